-- The words of each distinct text, once per occurrence.
SELECT text, word
FROM (SELECT text, unnest(string_split(lower(text), ' ')) AS word
      FROM (SELECT DISTINCT text FROM speech_events))
WHERE regexp_full_match(word, '[a-z]{3,}(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?')
