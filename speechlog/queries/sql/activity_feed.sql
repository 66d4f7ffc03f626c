SELECT count(*) OVER () + 1 - row_number() OVER (ORDER BY coalesce(timestamp, 0) DESC, request_id)
           AS number,
       request_id, text[:50] || if(length(text) > 50, '...', '') AS preview,
       coalesce(nullif(voice_selection, ''), 'N/A') AS voice,
       coalesce(nullif(language_selected, ''), 'N/A') AS language,
       coalesce(nullif(emotion_selected, ''), 'N/A') AS emotion, file_size
FROM speech_events ORDER BY number DESC LIMIT 5
