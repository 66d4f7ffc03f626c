SELECT to_timestamp(second // 60 * 60) AS window_start, count(*) AS requests_per_minute,
       avg(length) AS avg_text_length, max(length) AS max_text_length,
       min(length) AS min_text_length, favg(processing_time) AS avg_processing_time_sec
FROM unique_events WHERE abs(epoch_us(arrived_at) - second * 1000000) <= 600000000 GROUP BY 1
