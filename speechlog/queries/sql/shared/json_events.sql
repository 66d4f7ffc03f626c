-- The typed fields of every raw text that may hold an event. Only an object has a doc.
SELECT raw, doc, regexp_full_match(raw, '\s*') AS blank,
       doc ->> '$.request_id' AS request_id, doc ->> '$.text' AS text,
       CASE WHEN json_type(doc, '$.request_id') = 'VARCHAR' THEN request_id END AS string_id,
       CASE WHEN json_type(doc, '$.timestamp') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (doc ->> '$.timestamp')::DOUBLE END AS timestamp,
       CASE WHEN json_type(doc, '$.speed') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (doc ->> '$.speed')::DOUBLE END AS speed,
       CASE WHEN json_type(doc, '$.pitch') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (doc ->> '$.pitch')::DOUBLE END AS pitch,
       CASE WHEN json_type(doc, '$.processing_time') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (doc ->> '$.processing_time')::DOUBLE END AS processing_time,
       CASE WHEN json_type(doc, '$.length') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(doc ->> '$.length' AS INT) END AS length,
       CASE WHEN json_type(doc, '$.volume') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(doc ->> '$.volume' AS INT) END AS volume,
       CASE WHEN json_type(doc, '$.success') = 'BOOLEAN'
            THEN (doc ->> '$.success')::BOOLEAN END AS success
FROM (SELECT raw, CASE WHEN json_valid(raw) THEN
                      CASE WHEN json_type(raw) = 'OBJECT' THEN raw::JSON END END AS doc
      FROM (SELECT coalesce(content, '') AS raw FROM event_files
            UNION SELECT raw FROM file_lines
            UNION SELECT line FROM event_log_lines))
