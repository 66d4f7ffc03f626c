SELECT day, setting, count(*) FILTER (same) AS kept, count(*) FILTER (same IS NULL) AS defaulted,
       count(*) FILTER (NOT same) AS overridden
FROM (SELECT make_timestamp(epoch_us(submitted_at))::DATE AS day,
             unnest(['voice', 'language', 'emotion', 'speed', 'pitch', 'volume']) AS setting,
             unnest([sent.voice = used.voice, sent.language = used.language,
                     sent.emotion = used.emotion, sent.speed = used.speed,
                     sent.pitch = used.pitch, sent.volume = used.volume]) AS same
      FROM speech_requests sent JOIN styled_requests used USING (request_no))
GROUP BY day, setting
