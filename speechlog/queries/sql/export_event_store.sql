SELECT * EXCLUDE (arrived_at) FROM speech_events
