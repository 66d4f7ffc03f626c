WITH sized AS (
    SELECT *, length // 50 AS bucket FROM unique_events WHERE processing_time > 0 AND length > 0
)
SELECT request_id, processing_time, peers, typical_seconds,
       processing_time / typical_seconds AS slowdown
FROM sized
JOIN (SELECT provider, language, bucket, count(*) AS peers,
             list(processing_time ORDER BY processing_time)[(count(*) + 1) // 2] AS typical_seconds
      FROM sized GROUP BY ALL) USING (provider, language, bucket)
WHERE peers >= 10 AND processing_time > 4 * typical_seconds
