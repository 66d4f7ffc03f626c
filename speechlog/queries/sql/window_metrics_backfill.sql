SELECT grain, to_timestamp(second // width * width) AS window_start, count(*) AS requests,
       avg(length) AS avg_text_length, max(length) AS max_text_length,
       min(length) AS min_text_length, favg(processing_time) AS avg_processing_time_sec
FROM (SELECT *, unnest(['minute', 'hour', 'day']) AS grain, unnest([60, 3600, 86400]) AS width
      FROM labelled_events WHERE second IS NOT NULL)
GROUP BY 1, 2
