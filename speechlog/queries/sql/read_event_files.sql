SELECT file_name, request_id, timestamp, doc ->> '$.datetime' AS datetime, text, length,
       doc ->> '$.filename' AS filename, doc ->> '$.file_size' AS file_size,
       doc ->> '$.voice_provider' AS voice_provider,
       doc ->> '$.voice_selection' AS voice_selection,
       doc ->> '$.language_selected' AS language_selected,
       doc ->> '$.emotion_selected' AS emotion_selected,
       speed, pitch, volume, processing_time, success,
       doc ->> '$.service' AS service, doc ->> '$.version' AS version,
       doc ->> '$.method' AS method, doc ->> '$.endpoint' AS endpoint,
       doc ->> '$.client_ip' AS client_ip, doc ->> '$.user_agent' AS user_agent,
       doc ->> '$.output_format' AS output_format,
       doc ->> '$.conversion_tool' AS conversion_tool,
       doc ->> '$.hostname' AS hostname, doc ->> '$.platform' AS platform
FROM file_events WHERE readable
