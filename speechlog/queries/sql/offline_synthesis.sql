SELECT request_no, voice_index, gender, rate, coalesce(strlen(audio) > 100, false) AS success,
       CASE WHEN success THEN strlen(audio) END AS size_bytes,
       CASE WHEN success THEN sha256(audio) END AS audio_sha256
FROM (SELECT *, trunc(200 * speed)::INT AS rate,
             repeat(voice_index || '|' || rate || '|' || styled_text, 6) AS audio
      FROM voiced_requests JOIN listed_voices USING (voice_index))
