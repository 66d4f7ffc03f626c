SELECT provider, day, count(*) AS clips, count(*) - count(size) AS unreadable,
       coalesce(fsum(size), 0) AS bytes,
       sum(coalesce(fsum(size), 0)) OVER (PARTITION BY provider ORDER BY day) AS cumulative_bytes
FROM (SELECT *, CASE WHEN regexp_full_match(file_size, '\d+(\.\d+)? (B|KB|MB)') THEN
                    split_part(file_size, ' ', 1)::DOUBLE
                    * CASE split_part(file_size, ' ', 2)
                          WHEN 'B' THEN 1 WHEN 'KB' THEN 1024 ELSE 1048576 END
                END AS size
      FROM unique_events WHERE day IS NOT NULL)
GROUP BY provider, day
