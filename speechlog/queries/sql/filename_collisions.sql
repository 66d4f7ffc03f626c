SELECT request_id, name, count(*) OVER (PARTITION BY name) AS events_with_name,
       first(request_id) OVER newest_first AS surviving_request_id,
       row_number() OVER newest_first > 1 AS overwritten
FROM unique_events WHERE name IS NOT NULL
WINDOW newest_first AS (PARTITION BY name ORDER BY coalesce(timestamp, 0) DESC, request_id)
QUALIFY events_with_name > 1
