WITH owners AS (
    SELECT *,
           CASE WHEN regexp_full_match(file_size, '\d+(\.\d+)? (B|KB|MB)') THEN
               split_part(file_size, ' ', 1)::DOUBLE
               * CASE split_part(file_size, ' ', 2) WHEN 'B' THEN 1 WHEN 'KB' THEN 1024 ELSE 1048576 END
           END AS logged,
           coalesce(octet_length(content) > 100
                    AND 100 * octet_length(content) BETWEEN 99 * logged AND 101 * logged, false) AS intact
    FROM unique_events LEFT JOIN audio_files USING (name) WHERE name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY coalesce(timestamp, 0) DESC, request_id) = 1
), planned AS (
    SELECT name, request_id,
           min(name) FILTER (intact) OVER (PARTITION BY text, voice_provider, output_format,
                                           language_selected, emotion_selected) AS twin,
           CASE WHEN intact THEN 'kept'
                WHEN regexp_full_match(coalesce(text, ''), ' *') THEN 'unrecoverable'
                WHEN twin IS NOT NULL THEN 'copied' ELSE 'queued' END AS action
    FROM owners
)
SELECT p.name, request_id, action, if(action = 'copied', twin, NULL) AS source_name,
       octet_length(content) AS size_bytes, sha256(content) AS content_sha256
FROM planned p
LEFT JOIN audio_files f ON f.name = CASE action WHEN 'kept' THEN p.name WHEN 'copied' THEN twin END
