SELECT * FROM listed_voices
