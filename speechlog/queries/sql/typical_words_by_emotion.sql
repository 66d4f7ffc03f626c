SELECT emotion,
       row_number() OVER (PARTITION BY emotion
                          ORDER BY frequency / overall DESC, frequency DESC, word)::INT AS rank,
       word, frequency, frequency / overall AS share
FROM (SELECT emotion, word, count(*) AS frequency, sum(count(*)) OVER (PARTITION BY word) AS overall
      FROM unique_events JOIN text_words USING (text)
      WHERE emotion_selected IN ('happy', 'sad', 'angry', 'calm') GROUP BY emotion, word)
WHERE overall >= 20 QUALIFY rank <= 10
