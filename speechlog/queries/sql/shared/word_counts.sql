-- Occurrences of each word in all stored rows.
SELECT word, count(*) AS frequency FROM speech_events JOIN text_words USING (text) GROUP BY word
