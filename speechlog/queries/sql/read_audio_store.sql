SELECT name, if(ends_with(name, '.wav'), 'audio/wav', 'audio/mpeg') AS mime,
       octet_length(content) AS size_bytes, sha256(content) AS content_sha256,
       size_bytes > 100 AS usable
FROM audio_files
