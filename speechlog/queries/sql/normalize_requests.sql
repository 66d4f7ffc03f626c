SELECT request_no, voice, language, emotion, speed, pitch, volume FROM styled_requests
