-- Each log line, with the first bad line of its log.
SELECT log_name, line_no, e.*,
       min(line_no) FILTER (doc IS NULL AND NOT blank) OVER (PARTITION BY log_name) AS first_bad_line
FROM event_log_lines JOIN json_events e ON raw = line
