WITH owned AS (
    SELECT request_id, asked - second AS wait
    FROM (SELECT DISTINCT download_id, name, epoch_us(requested_at) // 1000000 AS asked
          FROM audio_downloads)
    JOIN unique_events USING (name) WHERE second <= asked
    QUALIFY row_number() OVER (PARTITION BY download_id ORDER BY second DESC, request_id) = 1
)
SELECT day, language, count(*) AS events, count(fetches) AS fetched_events,
       coalesce(sum(fetches), 0)::BIGINT AS downloads, avg(wait) AS avg_wait_seconds
FROM unique_events
LEFT JOIN (SELECT request_id, count(*) AS fetches, min(wait) AS wait FROM owned GROUP BY 1)
    USING (request_id)
WHERE day IS NOT NULL AND name IS NOT NULL GROUP BY day, language
