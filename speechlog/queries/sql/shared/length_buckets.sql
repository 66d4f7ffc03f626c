-- Stored rows per length bucket.
SELECT trunc(length / 50)::INT AS length_bucket, count(*) AS count FROM speech_events GROUP BY 1
