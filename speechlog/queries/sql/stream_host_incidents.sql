WITH judged AS (
    SELECT hostname, call_id, received_at,
           served AND abs(epoch_us(finished_at) - epoch_us(received_at)) <= 120000000 AS fine
    FROM parsed_calls WHERE hostname IS NOT NULL AND doc IS NOT NULL AND text <> ''
), numbered AS (
    SELECT *, sum(fine::INT) OVER (PARTITION BY hostname ORDER BY received_at, call_id) - fine::INT AS run
    FROM judged
)
SELECT hostname, first(call_id ORDER BY received_at, call_id) AS first_call_id,
       min(received_at) AS started_at, list(received_at ORDER BY received_at)[3] AS confirmed_at,
       max(received_at) FILTER (fine) AS recovered_at, count(*) FILTER (NOT fine) AS failures
FROM numbered GROUP BY hostname, run HAVING failures >= 3
