SELECT count(*) AS total_requests,
       printf('%.2f', coalesce(avg(length), 0))::DOUBLE AS avg_text_length,
       printf('%.2f', favg(coalesce(speed, 1)))::DOUBLE AS avg_speed,
       printf('%.2f', favg(coalesce(pitch, 1)))::DOUBLE AS avg_pitch,
       to_timestamp(max(second)) AS last_request_time
FROM labelled_events
