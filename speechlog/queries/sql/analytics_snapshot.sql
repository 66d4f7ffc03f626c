WITH counted AS (SELECT * FROM file_events WHERE readable)
SELECT 'summary' AS section, item, printf('%.2f', figure)::DOUBLE AS value
FROM (SELECT unnest(['total_requests', 'avg_text_length', 'avg_speed', 'avg_pitch']) AS item,
             unnest([count(*), coalesce(avg(length), 0),
                     favg(coalesce(speed, 1)), favg(coalesce(pitch, 1))]) AS figure
      FROM counted)
WHERE figure IS NOT NULL
UNION ALL
SELECT 'voice', coalesce(doc ->> '$.voice_selection', 'unknown'), count(*) FROM counted GROUP BY 2
UNION ALL
SELECT 'emotion', coalesce(doc ->> '$.emotion_selected', 'happy'), count(*) FROM counted GROUP BY 2
UNION ALL
SELECT 'language', coalesce(doc ->> '$.language_selected', 'en'), count(*) FROM counted GROUP BY 2
UNION ALL
SELECT 'recent', file_name,
       row_number() OVER (ORDER BY coalesce(timestamp, 0) DESC, request_id, file_name) AS place
FROM counted QUALIFY place <= 10
