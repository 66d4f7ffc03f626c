SELECT request_no, regexp_replace(speed::VARCHAR, '\.0$', '') || 'x' AS speed_label,
       CASE WHEN pitch < 1 THEN 'Low' WHEN pitch > 1 THEN 'High' ELSE 'Normal' END AS pitch_label,
       volume || '%' AS volume_label, volume / 100 AS gain,
       trunc(200 * speed)::INT AS words_per_minute
FROM styled_requests
