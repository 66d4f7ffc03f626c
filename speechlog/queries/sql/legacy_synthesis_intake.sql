WITH judged AS (
    SELECT *, CASE WHEN doc IS NULL OR text IS NULL THEN 500 WHEN text = '' THEN 400
                   WHEN served THEN 200 ELSE 500 END AS status
    FROM parsed_calls
)
SELECT call_id, status, md5('legacy-call:' || call_id) AS request_id,
       strftime(make_timestamp(epoch_us(finished_at)), '%Y-%m-%d %H:%M:%S') AS datetime,
       length(text)::INT AS length, file_size,
       round_even((epoch_us(finished_at) - epoch_us(received_at)) / 1000, 0) / 1000
           AS processing_time,
       method, endpoint, client_ip, user_agent, hostname, platform, 'wav' AS output_format
FROM judged JOIN display_sizes USING (size_bytes) WHERE status = 200
UNION ALL BY NAME
SELECT call_id, status FROM judged WHERE status <> 200
