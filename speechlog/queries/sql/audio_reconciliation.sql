SELECT name, coalesce(logged, 0) AS events, size_bytes,
       CASE WHEN content IS NULL THEN 'missing' WHEN logged IS NULL THEN 'orphan'
            WHEN size_bytes <= 100 THEN 'unusable' WHEN logged_size = file_size THEN 'ok'
            ELSE 'size_mismatch' END AS state
FROM (SELECT name, count(*) AS logged,
             first(file_size ORDER BY coalesce(timestamp, 0) DESC, request_id) AS logged_size
      FROM unique_events WHERE name IS NOT NULL GROUP BY name)
FULL JOIN audio_files USING (name)
LEFT JOIN display_sizes ON size_bytes = octet_length(content)
