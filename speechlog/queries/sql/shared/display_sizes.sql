-- The displayed form of every clip size that occurs.
SELECT size_bytes,
       CASE WHEN size_bytes < 1024 THEN size_bytes || ' B'
            WHEN size_bytes < 1048576
            THEN regexp_replace(printf('%.2f', size_bytes / 1024), '0$', '') || ' KB'
            ELSE regexp_replace(printf('%.2f', size_bytes / 1048576), '0$', '') || ' MB'
       END AS file_size
FROM (SELECT octet_length(audio) AS size_bytes FROM engine_replies
      UNION SELECT octet_length(content) FROM audio_files)
