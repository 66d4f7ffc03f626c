SELECT name, max(octet_length(content)) AS size_bytes, count(DISTINCT download_id) AS downloads,
       greatest(max(modified_at), max(requested_at)) AS last_used,
       last_used + INTERVAL 168 HOURS < greatest((SELECT max(modified_at) FROM audio_files),
                                                 (SELECT max(requested_at) FROM audio_downloads))
           AS expired
FROM audio_files LEFT JOIN audio_downloads USING (name) GROUP BY name
