SELECT DISTINCT request_id, NULL::VARCHAR AS source_file, arrived_at, timestamp, text, length,
                voice_provider
FROM speech_events
UNION ALL
SELECT string_id, file_name, modified_at, timestamp, text, length, doc ->> '$.voice_provider'
FROM file_events
WHERE readable AND string_id <> '' AND string_id NOT IN (SELECT request_id FROM speech_events)
QUALIFY row_number() OVER (PARTITION BY string_id ORDER BY modified_at, file_name) = 1
