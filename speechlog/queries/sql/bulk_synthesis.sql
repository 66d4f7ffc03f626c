SELECT request_no,
       CASE WHEN error IS NULL THEN 200 WHEN error = 'Text required' THEN 400 ELSE 500 END AS status,
       language, emotion, size_bytes, audio_sha256, error
FROM spoken_requests
