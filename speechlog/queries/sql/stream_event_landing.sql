SELECT string_id AS request_id, file_name AS source_file,
       to_timestamp(floor(timestamp)) AS event_time, text, length
FROM line_events WHERE string_id <> ''
QUALIFY row_number() OVER (PARTITION BY string_id ORDER BY modified_at, file_name, line_no) = 1
