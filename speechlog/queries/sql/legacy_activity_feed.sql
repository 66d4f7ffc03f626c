SELECT log_name, row_number() OVER (PARTITION BY log_name ORDER BY line_no)::INT AS slot,
       line_no, text[:30] || '...' AS preview, length
FROM (SELECT * FROM log_entries WHERE first_bad_line IS NULL AND NOT blank
      QUALIFY row_number() OVER (PARTITION BY log_name ORDER BY line_no DESC) <= 10)
