SELECT request_id, timestamp, to_timestamp(second) AS event_time,
       strftime(make_timestamp((second + 330 * 60) * 1000000), '%Y-%m-%d %H:%M:%S') AS local_datetime,
       text, length, file_size, voice_provider, processing_time
FROM labelled_events
