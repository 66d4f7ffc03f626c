SELECT log_name, line_no,
       CASE WHEN blank THEN 'blank' WHEN doc IS NULL THEN 'quarantined' ELSE 'migrated' END
           AS disposition,
       CASE WHEN doc IS NOT NULL
            THEN coalesce(nullif(string_id, ''), log_name || ':' || line_no) END AS request_id,
       to_timestamp(floor(timestamp)) AS event_time, coalesce(length, length(text))::INT AS length
FROM log_entries
