SELECT request_no, emotion AS style, styled_text, speed_multiplier FROM styled_requests
