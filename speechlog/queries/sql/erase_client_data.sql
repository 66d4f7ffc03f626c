WITH forgotten AS (SELECT unnest(['192.0.2.10', '10.0.0.3', '2001:db8:1::5']) AS address),
verdicts AS (
    SELECT 'speech_events' AS store, client_ip IN (FROM forgotten) AS erased FROM speech_events
    UNION ALL SELECT 'api_calls', client_ip IN (FROM forgotten) FROM api_calls
    UNION ALL SELECT 'audio_downloads', client_ip IN (FROM forgotten) FROM audio_downloads
    UNION ALL
    SELECT 'engine_replies',
           call_id IN (SELECT call_id FROM api_calls WHERE client_ip IN (FROM forgotten))
    FROM engine_replies
    UNION ALL
    SELECT 'audio_files',
           name IN (SELECT name FROM labelled_events WHERE client_ip IN (FROM forgotten))
    FROM audio_files
    UNION ALL
    SELECT 'event_files', EXISTS (FROM forgotten WHERE contains(content, '"' || address || '"'))
    FROM event_files
    UNION ALL
    SELECT 'event_log_lines', EXISTS (FROM forgotten WHERE contains(line, '"' || address || '"'))
    FROM event_log_lines
)
SELECT s.store, count(*) FILTER (erased) AS erased_rows, count(v.store) - erased_rows AS kept_rows
FROM (SELECT unnest(['speech_events', 'api_calls', 'audio_downloads', 'engine_replies',
                     'audio_files', 'event_files', 'event_log_lines']) AS store) s
LEFT JOIN verdicts v ON v.store = s.store
GROUP BY s.store
