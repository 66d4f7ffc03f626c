SELECT 'minute' AS report,
       strftime(make_timestamp(floor(timestamp)::BIGINT * 1000000), '%Y-%m-%d %H:%M') AS item,
       count(*) AS total, avg(length) AS avg_text_length, max(length) AS max_text_length,
       min(length) AS min_text_length, favg(processing_time) AS avg_processing_time_sec
FROM line_events WHERE timestamp IS NOT NULL GROUP BY 2
UNION ALL BY NAME
SELECT 'length' AS report, coalesce(trunc(length / 50)::INT::VARCHAR, 'null') AS item,
       count(*) AS total
FROM line_events GROUP BY 2
UNION ALL BY NAME
SELECT 'word' AS report, item, count(*) AS total
FROM (SELECT unnest(string_split(lower(text), ' ')) AS item FROM line_events)
WHERE regexp_full_match(item, '[a-z]{3,}(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?') GROUP BY 2
