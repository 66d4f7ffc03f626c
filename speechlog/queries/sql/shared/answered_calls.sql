-- Each call once, with its reply if it has one.
SELECT c.*, r.finished_at, r.error AS engine_error, octet_length(r.audio) AS size_bytes,
       coalesce(r.error IS NULL AND octet_length(r.audio) > 100, false) AS served
FROM (SELECT DISTINCT * FROM api_calls) c LEFT JOIN engine_replies r USING (call_id)
