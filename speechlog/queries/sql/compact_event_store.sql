SELECT coalesce(day::VARCHAR, 'undated') AS day, count(*) AS events,
       sum(copies - 1)::BIGINT AS repeats_removed, coalesce(sum(length), 0)::BIGINT AS total_length,
       min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp
FROM (SELECT request_id, day, timestamp, length, count(*) AS copies
      FROM labelled_events GROUP BY ALL)
GROUP BY 1
