SELECT 'summary' AS section, item, printf('%.2f', figure)::DOUBLE AS value
FROM (SELECT unnest(['total_requests', 'avg_text_length', 'avg_speed', 'avg_pitch']) AS item,
             unnest([count(*), coalesce(avg(length), 0), favg(speed), favg(pitch)]) AS figure
      FROM logged_calls)
WHERE figure IS NOT NULL
UNION ALL SELECT 'voice', voice_selection, count(*) FROM logged_calls GROUP BY 2
UNION ALL SELECT 'emotion', emotion_selected, count(*) FROM logged_calls GROUP BY 2
UNION ALL SELECT 'language', language_selected, count(*) FROM logged_calls GROUP BY 2
