WITH counted AS (
    SELECT language, [len(regexp_extract_all(text, '[\x{3040}-\x{30FF}\x{4E00}-\x{9FFF}]')),
                      len(regexp_extract_all(text, '[\x{0900}-\x{097F}]')),
                      len(regexp_extract_all(text, '[A-Za-z\x{C0}-\x{024F}]')),
                      len(regexp_extract_all(text, '[\x{0C00}-\x{0C7F}]'))] AS counts,
           if(list_max(counts) > 0,
              ['cjk', 'devanagari', 'latin', 'telugu'][list_position(counts, list_max(counts))],
              'none') AS script
    FROM unique_events WHERE language_selected IN ('en', 'hi', 'te', 'es', 'fr', 'de', 'ja', 'zh')
)
SELECT language, script, count(*) AS requests,
       count(*) / sum(count(*)) OVER (PARTITION BY language) AS share,
       script NOT IN ('none', CASE WHEN language = 'hi' THEN 'devanagari'
                                   WHEN language = 'te' THEN 'telugu'
                                   WHEN language IN ('ja', 'zh') THEN 'cjk'
                                   ELSE 'latin' END) AS mismatch
FROM counted GROUP BY language, script
