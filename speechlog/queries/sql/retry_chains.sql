WITH paused AS (
    SELECT *, row_number() OVER resends AS attempt,
           epoch_us(received_at) - lag(epoch_us(received_at)) OVER resends AS pause
    FROM answered_calls WHERE client_ip IS NOT NULL AND body IS NOT NULL
    WINDOW resends AS (PARTITION BY client_ip, body ORDER BY received_at, call_id)
)
SELECT arg_min(call_id, attempt) AS first_call_id, arg_max(call_id, attempt) AS last_call_id,
       client_ip, min(received_at) AS started_at, count(*) AS attempts,
       count(*) FILTER (served) AS served, arg_max(served, attempt) AS last_served
FROM (SELECT *, count(*) FILTER (pause > 120000000)
                    OVER (PARTITION BY client_ip, body ORDER BY attempt) AS run
      FROM paused)
GROUP BY client_ip, body, run HAVING count(*) > 1
