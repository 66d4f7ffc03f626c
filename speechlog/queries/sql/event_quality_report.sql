SELECT 'repeated_row' AS rule, count(*) - count(DISTINCT request_id) AS violations
FROM speech_events
UNION ALL
SELECT unnest(['missing_field', 'empty_text', 'length_mismatch', 'unknown_emotion',
               'control_out_of_range', 'negative_time', 'bad_file_size']),
       unnest([count(*) FILTER (timestamp IS NULL OR text IS NULL
                                OR length IS NULL OR filename IS NULL),
               count(*) FILTER (text = ''),
               count(*) FILTER (length <> length(text)),
               count(*) FILTER (emotion_selected NOT IN ('happy', 'sad', 'angry', 'calm')),
               count(*) FILTER (speed NOT BETWEEN 0.5 AND 2 OR pitch NOT BETWEEN 0.5 AND 2
                                OR volume NOT BETWEEN 0 AND 100),
               count(*) FILTER (processing_time < 0),
               count(*) FILTER (NOT regexp_full_match(file_size, '\d+(\.\d+)? (B|KB|MB)'))])
FROM unique_events
