SELECT 'voice' AS panel, voice AS item, upper(voice) AS label, count(*)::DOUBLE AS amount
FROM labelled_events GROUP BY voice
UNION ALL
SELECT 'language', language, upper(language), count(*) FROM labelled_events GROUP BY language
UNION ALL
SELECT 'emotion', emotion,
       CASE emotion WHEN 'happy' THEN '😊' WHEN 'sad' THEN '😢' WHEN 'angry' THEN '😠'
                    WHEN 'calm' THEN '😌' ELSE emotion END,
       count(*)
FROM labelled_events GROUP BY emotion
UNION ALL
SELECT 'stats', 'total_requests', NULL, count(*) FROM speech_events
UNION ALL
SELECT 'stats', 'avg_text_length', NULL, printf('%.2f', coalesce(avg(length), 0))::DOUBLE
FROM speech_events
UNION ALL
SELECT 'stats', 'last_request_time',
       coalesce(strftime(make_timestamp(max(second) * 1000000), '%H:%M:%S'), '--:--'), NULL
FROM labelled_events
