SELECT log_name, row_number() OVER (PARTITION BY log_name ORDER BY line_no) AS position, line_no,
       timestamp, request_id, text, length, doc ->> '$.filename' AS filename
FROM log_entries WHERE first_bad_line IS NULL AND NOT blank
