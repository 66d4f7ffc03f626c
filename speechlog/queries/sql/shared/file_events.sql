-- Each file read as one event.
SELECT file_name, modified_at, e.*, ends_with(file_name, '.json') AND doc IS NOT NULL AS readable
FROM event_files JOIN json_events e ON raw = coalesce(content, '')
