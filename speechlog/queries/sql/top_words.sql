SELECT row_number() OVER (ORDER BY frequency DESC, word)::INT AS rank, word, frequency
FROM word_counts QUALIFY rank <= 10
