SELECT request_no, voice AS voice_selection, language AS language_selected,
       emotion AS emotion_selected, speed, pitch, volume, length(text)::INT AS length, size_bytes
FROM spoken_requests WHERE error IS NULL
