-- The host's voices with their gaps filled.
SELECT voice_index, coalesce(voice_id, voice_index::VARCHAR) AS id,
       coalesce(name, 'Voice' || voice_index) AS name,
       if(voice_index % 2 = 0, 'female', 'male') AS gender, provider, cost
FROM host_voices
