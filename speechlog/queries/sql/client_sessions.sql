WITH paused AS (
    SELECT *, second - lag(second) OVER (PARTITION BY client_ip ORDER BY second) AS pause
    FROM unique_events WHERE client_ip IS NOT NULL AND second IS NOT NULL
)
SELECT client_ip, to_timestamp(min(second)) AS session_start,
       to_timestamp(max(second)) AS session_end, count(*) AS requests,
       count(DISTINCT text) AS distinct_texts, sum(greatest(length, 0))::BIGINT AS characters
FROM (SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY client_ip ORDER BY second) AS visit
      FROM paused)
GROUP BY client_ip, visit
