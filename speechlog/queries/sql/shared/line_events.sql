-- Each non-blank line of a file read as one event.
SELECT * FROM file_lines JOIN json_events USING (raw) WHERE NOT blank
