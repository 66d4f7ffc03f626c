SELECT request_no, voice_index, name AS voice_name, gender, strict_voice_index
FROM voiced_requests JOIN listed_voices USING (voice_index)
