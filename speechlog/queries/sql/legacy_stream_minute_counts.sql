SELECT to_timestamp(opening) AS window_start, to_timestamp(opening + 60) AS window_end,
       count(*) AS count
FROM (SELECT floor(timestamp)::BIGINT // 60 * 60 AS opening FROM line_events)
WHERE opening IS NOT NULL GROUP BY opening
