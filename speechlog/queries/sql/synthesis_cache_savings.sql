SELECT day, count(*) AS requests, count(*) FILTER (pause <= 86400) AS repeats,
       coalesce(fsum(greatest(processing_time, 0)) FILTER (pause <= 86400), 0) AS seconds_saved
FROM (SELECT *, second - lag(second) OVER (PARTITION BY text, provider, language, emotion
                                           ORDER BY second, request_id) AS pause
      FROM unique_events WHERE second IS NOT NULL AND text IS NOT NULL)
GROUP BY day
