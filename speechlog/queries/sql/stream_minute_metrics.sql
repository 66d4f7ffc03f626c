SELECT to_timestamp(second // 60 * 60) AS window_start,
       to_timestamp(second // 60 * 60 + 60) AS window_end, count(*) AS requests_per_minute,
       avg(length) AS avg_text_length, max(length) AS max_text_length,
       min(length) AS min_text_length, favg(processing_time) AS avg_processing_time_sec
FROM labelled_events WHERE second IS NOT NULL GROUP BY 1, 2
