WITH paused AS (
    SELECT client_ip, received_at,
           epoch_us(received_at)
               - lag(epoch_us(received_at)) OVER (PARTITION BY client_ip ORDER BY received_at) AS pause
    FROM answered_calls WHERE client_ip IS NOT NULL
)
SELECT client_ip, min(received_at) AS first_call_at, max(received_at) AS last_call_at,
       count(*) AS calls
FROM (SELECT *, count(*) FILTER (pause > 1800000000)
                    OVER (PARTITION BY client_ip ORDER BY received_at) AS visit
      FROM paused)
GROUP BY client_ip, visit
