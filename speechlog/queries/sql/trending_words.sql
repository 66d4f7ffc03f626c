WITH daily AS (
    SELECT day, word, count(*) AS frequency
    FROM unique_events JOIN text_words USING (text) WHERE day IS NOT NULL GROUP BY day, word
), compared AS (
    SELECT today.*, coalesce(yesterday.frequency, 0) AS previous_frequency,
           (today.frequency + 5) / (previous_frequency + 5) AS growth
    FROM daily today
    LEFT JOIN daily yesterday ON yesterday.word = today.word AND yesterday.day = today.day - 1
)
SELECT day, row_number() OVER (PARTITION BY day ORDER BY growth DESC, word)::INT AS rank,
       word, frequency, previous_frequency, growth
FROM compared WHERE frequency > previous_frequency QUALIFY rank <= 10
