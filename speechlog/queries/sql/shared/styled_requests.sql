-- Queued requests, normalised and styled.
SELECT r.*, prefix || text || suffix AS styled_text, speed_multiplier
FROM (SELECT request_no, text, coalesce(voice, 'female') AS voice,
             coalesce(language, 'en') AS language,
             if(emotion IN ('sad', 'angry', 'calm'), emotion, 'happy') AS emotion,
             greatest(0.5, least(2, coalesce(speed, 1))) AS speed,
             greatest(0.5, least(2, coalesce(pitch, 1))) AS pitch,
             greatest(0, least(100, coalesce(volume, 100))) AS volume
      FROM speech_requests) r
JOIN emotion_styles USING (emotion)
