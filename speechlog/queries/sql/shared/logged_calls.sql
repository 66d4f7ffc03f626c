-- The event of each successful call.
SELECT call_id, epoch_us(finished_at) / 1e6 AS timestamp,
       strftime(make_timestamp(epoch_us(finished_at)), '%Y-%m-%d %H:%M:%S') AS datetime,
       md5('call:' || call_id) AS request_id, text, length(text)::INT AS length,
       'tts_' || request_id AS filename, file_size, 'Hosted Speech' AS voice_provider,
       voice AS voice_selection, language AS language_selected,
       if(emotion IN ('sad', 'angry', 'calm'), emotion, 'happy') AS emotion_selected,
       greatest(0.5, least(2, speed)) AS speed, greatest(0.5, least(2, pitch)) AS pitch,
       greatest(0, least(100, volume))::INT AS volume,
       round_even((epoch_us(finished_at) - epoch_us(received_at)) / 1000, 0) / 1000
           AS processing_time,
       true AS success
FROM parsed_calls JOIN display_sizes USING (size_bytes)
WHERE bad_field IS NULL AND text <> '' AND served
