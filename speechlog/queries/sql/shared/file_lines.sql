-- The lines of every event file.
SELECT file_name, modified_at, unnest(parts) AS raw, generate_subscripts(parts, 1) AS line_no
FROM (SELECT *, regexp_split_to_array(content, '\r\n|\r|\n') AS parts FROM event_files)
