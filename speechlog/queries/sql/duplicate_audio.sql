SELECT first(name ORDER BY modified_at, name) AS keep_name, count(*) AS copies,
       octet_length(content) AS size_bytes, size_bytes * (copies - 1) AS reclaimable_bytes
FROM audio_files WHERE octet_length(content) > 100 GROUP BY content HAVING count(*) > 1
