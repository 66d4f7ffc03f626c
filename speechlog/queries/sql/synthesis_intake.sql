SELECT call_id,
       CASE WHEN e.success THEN 200 WHEN bad_field IS NULL AND c.text = '' THEN 400
            ELSE 500 END AS status,
       CASE WHEN bad_field IS NOT NULL THEN 'Invalid request'
            WHEN c.text = '' THEN 'Text required'
            WHEN finished_at IS NULL OR engine_error IS NOT NULL THEN 'Speech generation failed'
            WHEN NOT served THEN 'MP3 file not created' END AS error,
       voice_selection AS voice, language_selected AS language, emotion_selected AS emotion,
       e.speed, e.pitch, e.volume, e.length, CASE WHEN e.success THEN '$0.00' END AS cost,
       '/download/' || filename || '.mp3' AS audio_url
FROM parsed_calls c LEFT JOIN logged_calls e USING (call_id)
