SELECT log_name, true AS success, NULL::BIGINT AS first_bad_line, count(doc) AS total_requests,
       printf('%.2f', coalesce(avg(length), 0))::DOUBLE AS avg_text_length,
       coalesce(array_to_string(
           (list(line_no ORDER BY line_no) FILTER (NOT blank))[greatest(1, count(doc) - 9):], ','),
           '') AS tail_lines,
       last(timestamp ORDER BY line_no) FILTER (NOT blank) AS last_timestamp
FROM log_entries WHERE first_bad_line IS NULL GROUP BY log_name
UNION ALL BY NAME
SELECT DISTINCT log_name, false AS success, first_bad_line
FROM log_entries WHERE first_bad_line IS NOT NULL
