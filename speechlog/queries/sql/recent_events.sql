SELECT *, row_number() OVER (ORDER BY coalesce(timestamp, 0) DESC, request_id)::INT AS rank
FROM speech_events QUALIFY rank <= 10
