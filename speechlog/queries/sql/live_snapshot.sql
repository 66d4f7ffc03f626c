SELECT 'summary' AS section, item, printf('%.2f', figure)::DOUBLE AS value
FROM (SELECT unnest(['total_requests', 'avg_text_length', 'avg_speed', 'avg_pitch']) AS item,
             unnest([count(*), coalesce(avg(length), 0),
                     favg(coalesce(speed, 1)), favg(coalesce(pitch, 1))]) AS figure
      FROM speech_events)
WHERE figure IS NOT NULL
UNION ALL SELECT 'voice', voice, count(*) FROM labelled_events GROUP BY 2
UNION ALL SELECT 'emotion', emotion, count(*) FROM labelled_events GROUP BY 2
UNION ALL SELECT 'language', language, count(*) FROM labelled_events GROUP BY 2
UNION ALL
SELECT 'recent', request_id,
       row_number() OVER (ORDER BY coalesce(timestamp, 0) DESC, request_id) AS place
FROM unique_events QUALIFY place <= 10
