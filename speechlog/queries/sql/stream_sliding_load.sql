SELECT to_timestamp(opening) AS window_start, to_timestamp(opening + 300) AS window_end, provider,
       count(*) AS requests, sum(greatest(length, 0))::BIGINT AS characters,
       fsum(greatest(processing_time, 0)) AS busy_seconds
FROM (SELECT *, (second // 60 - unnest(range(5))) * 60 AS opening
      FROM labelled_events WHERE second IS NOT NULL)
GROUP BY opening, provider
