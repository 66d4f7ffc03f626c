SELECT field,
       CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN kind = 'VARCHAR' THEN 'string' ELSE lower(kind) END AS json_type,
       count(*) AS files, min(modified_at) AS first_seen, max(modified_at) AS last_seen,
       field <> 'arrived_at' AND field IN (SELECT column_name FROM (DESCRIBE speech_events))
           AS declared
FROM (SELECT *, json_type(doc, '$."' || field || '"') AS kind
      FROM (SELECT modified_at, doc, unnest(json_keys(doc)) AS field FROM file_events))
GROUP BY 1, 2
