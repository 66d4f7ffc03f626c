SELECT make_timestamp(epoch_us(received_at))::DATE AS day, coalesce(hostname, 'unknown') AS host,
       count(*) AS calls, count(*) - count(finished_at) AS no_reply, count(engine_error) AS errors,
       count(finished_at) FILTER (engine_error IS NULL AND NOT served) AS no_audio,
       count(*) FILTER (served) AS served,
       (errors + no_audio) / nullif(count(finished_at), 0) AS failure_rate
FROM answered_calls GROUP BY 1, 2
