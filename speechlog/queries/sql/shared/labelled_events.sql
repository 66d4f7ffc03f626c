-- Every stored row, with its event time and the stand-ins for missing fields.
SELECT *,
       floor(timestamp)::BIGINT AS second,
       DATE '1970-01-01' + (second // 86400)::INT AS day,
       coalesce(voice_provider, 'unknown') AS provider,
       coalesce(voice_selection, 'unknown') AS voice,
       coalesce(emotion_selected, 'happy') AS emotion,
       coalesce(language_selected, 'en') AS language,
       filename || '.' || coalesce(output_format, 'mp3') AS name
FROM speech_events
