-- Each queued request with the voice that it gets under either rule.
SELECT r.*,
       coalesce((SELECT min(voice_index) FROM listed_voices
                 WHERE contains(gender, lower(r.voice)) OR contains(lower(name), lower(r.voice))),
                (SELECT min(voice_index) FROM listed_voices)) AS voice_index,
       coalesce((SELECT min(voice_index) FROM listed_voices
                 WHERE gender = lower(r.voice) OR contains(lower(name), lower(r.voice))),
                (SELECT min(voice_index) FROM listed_voices)) AS strict_voice_index
FROM styled_requests r
