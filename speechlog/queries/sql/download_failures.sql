SELECT make_timestamp(epoch_us(requested_at))::DATE AS day,
       CASE WHEN name IN (SELECT name FROM labelled_events) THEN 'lost'
            WHEN regexp_full_match(coalesce(name, ''), '\s*') THEN 'no_name'
            WHEN contains(name, '/') OR contains(name, '\') THEN 'path'
            WHEN split_part(lower(regexp_replace(name, '^\s+|\s+$', '', 'g')), '.', 1)
                 IN (SELECT split_part(lower(name), '.', 1) FROM labelled_events) THEN 'misspelt'
            ELSE 'unknown' END AS cause,
       count(DISTINCT download_id) AS downloads, count(DISTINCT name) AS names
FROM audio_downloads ANTI JOIN audio_files USING (name) GROUP BY 1, 2
