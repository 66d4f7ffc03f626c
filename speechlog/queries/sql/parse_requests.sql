SELECT call_id, bad_field, text, voice, language, emotion, speed, pitch, volume
FROM parsed_calls WHERE bad_field IS NULL
UNION ALL BY NAME
SELECT call_id, bad_field FROM parsed_calls WHERE bad_field IS NOT NULL
