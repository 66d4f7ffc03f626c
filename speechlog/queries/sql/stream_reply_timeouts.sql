SELECT call_id,
       CASE WHEN abs(wait) <= 120000000 THEN if(served, 'served', 'failed')
            ELSE 'unanswered' END AS outcome,
       CASE WHEN abs(wait) <= 120000000 THEN wait END AS wait_micros
FROM (SELECT *, epoch_us(finished_at) - epoch_us(received_at) AS wait FROM answered_calls)
