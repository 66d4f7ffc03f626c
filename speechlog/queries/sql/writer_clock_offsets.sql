SELECT coalesce(hostname, 'unknown') AS host,
       15 * floor((epoch(wall_clock) - second) / 900 + 0.5)::BIGINT AS offset_minutes,
       count(*) AS events, to_timestamp(min(second)) AS first_seen,
       to_timestamp(max(second)) AS last_seen
FROM (SELECT *, try_strptime(datetime, '%Y-%m-%d %H:%M:%S') AS wall_clock FROM unique_events)
WHERE second IS NOT NULL AND strftime(wall_clock, '%Y-%m-%d %H:%M:%S') = datetime
GROUP BY 1, 2
