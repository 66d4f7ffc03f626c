WITH hourly AS (
    SELECT second // 3600 AS hour, count(*) AS counted
    FROM unique_events WHERE second IS NOT NULL GROUP BY 1
), timeline AS (
    SELECT hour, coalesce(counted, 0) AS requests
    FROM (SELECT unnest(range(min(hour), max(hour) + 1)) AS hour FROM hourly)
    LEFT JOIN hourly USING (hour)
), compared AS (
    SELECT *, (SELECT median(past.requests)::BIGINT FROM timeline past
               WHERE t.hour - past.hour IN (24, 48, 72, 96, 120, 144, 168)
               HAVING count(*) = 7) AS baseline
    FROM timeline t
)
SELECT to_timestamp(hour * 3600) AS hour_start, requests, baseline,
       CASE WHEN baseline IS NULL THEN 'unknown' WHEN requests >= 3 * baseline + 10 THEN 'surge'
            WHEN baseline >= 3 * requests + 10 THEN 'drop' ELSE 'normal' END AS flag
FROM compared
