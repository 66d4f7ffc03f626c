SELECT provider, language, n AS requests, times[(50 * n + 99) // 100] AS p50,
       times[(95 * n + 99) // 100] AS p95, times[(99 * n + 99) // 100] AS p99,
       times[n] AS max_seconds, chars_per_second
FROM (SELECT provider, language, count(*) AS n,
             list(processing_time ORDER BY processing_time) AS times,
             sum(length) FILTER (length > 0) / fsum(processing_time) FILTER (length > 0)
                 AS chars_per_second
      FROM unique_events WHERE processing_time > 0 GROUP BY provider, language)
