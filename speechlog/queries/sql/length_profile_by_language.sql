SELECT language, length_bucket, count(*) AS requests,
       sum(count(*)) OVER (PARTITION BY language ORDER BY length_bucket)
           / sum(count(*)) OVER (PARTITION BY language) AS cumulative_share
FROM (SELECT language, length // 50 AS length_bucket FROM unique_events WHERE length >= 0)
GROUP BY language, length_bucket
