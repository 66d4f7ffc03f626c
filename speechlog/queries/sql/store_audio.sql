SELECT call_id, true AS stored, 'tts_' || md5('call:' || call_id) || '.mp3' AS name,
       'audio/mpeg' AS mime, size_bytes, file_size, sha256(audio) AS content_sha256
FROM engine_replies JOIN display_sizes ON size_bytes = octet_length(audio)
WHERE error IS NULL AND size_bytes > 100
UNION ALL BY NAME
SELECT call_id, false AS stored
FROM engine_replies WHERE error IS NOT NULL OR coalesce(octet_length(audio), 0) <= 100
