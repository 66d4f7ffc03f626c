SELECT grouping(e.voice, e.emotion, e.language)::INT AS level, coalesce(e.voice, '*') AS voice,
       coalesce(e.emotion, '*') AS emotion, coalesce(e.language, '*') AS language,
       count(*) AS requests, avg(length) AS avg_text_length,
       favg(coalesce(speed, 1)) AS avg_speed, favg(coalesce(pitch, 1)) AS avg_pitch
FROM labelled_events e GROUP BY CUBE (e.voice, e.emotion, e.language) HAVING count(*) > 0
