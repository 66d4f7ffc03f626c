SELECT min(request_no) AS first_request_no, language, emotion, count(*) AS requests,
       size_bytes IS NOT NULL AS cached, size_bytes, audio_sha256
FROM spoken_requests WHERE text <> ''
GROUP BY text, language, emotion, size_bytes, audio_sha256
