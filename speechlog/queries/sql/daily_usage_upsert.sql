SELECT day, language, count(*) AS requests, sum(greatest(length, 0))::BIGINT AS characters,
       fsum(greatest(processing_time, 0)) AS processing_seconds,
       make_timestamp(epoch_us(max(arrived_at)))::DATE AS last_arrival_date
FROM unique_events WHERE day IS NOT NULL GROUP BY day, language
