SELECT download_id, d.name, if(f.name IS NULL, 404, 200) AS status,
       CASE WHEN f.name IS NULL THEN 'File not found' END AS error,
       CASE WHEN ends_with(f.name, '.wav') THEN 'audio/wav'
            WHEN f.name IS NOT NULL THEN 'audio/mpeg' END AS mime,
       octet_length(content) AS size_bytes, sha256(content) AS content_sha256
FROM (SELECT DISTINCT * FROM audio_downloads) d LEFT JOIN audio_files f ON d.name = f.name
