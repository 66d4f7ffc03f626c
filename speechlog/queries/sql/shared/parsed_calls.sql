-- The fields of each call's body. A null text or control marks a fault.
WITH bodies AS (
    SELECT *, CASE WHEN json_valid(body) THEN
                  CASE WHEN json_type(body) = 'OBJECT' THEN body::JSON END END AS doc
    FROM answered_calls
), controls AS (
    SELECT call_id, control, json_type(doc, '$.' || control) AS kind,
           json_extract_string(doc, '$.' || control) AS spelling,
           CASE WHEN kind IS NULL THEN fallback
                WHEN kind = 'BOOLEAN' THEN (spelling = 'true')::INT
                WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                  OR kind = 'VARCHAR' AND regexp_full_match(trim(spelling), form)
                THEN spelling::DOUBLE
           END AS amount
    FROM (SELECT call_id, doc, unnest(['speed', 'pitch', 'volume']) AS control,
                 unnest([1, 1, 100]) AS fallback,
                 unnest(['[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?',
                         '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?', '[+-]?\d+']) AS form
          FROM bodies)
)
SELECT *,
       CASE WHEN coalesce(json_type(doc, '$.text'), 'NULL') IN ('NULL', 'VARCHAR')
            THEN coalesce(doc ->> '$.text', '') END AS text,
       coalesce(doc ->> '$.voice', 'female') AS voice,
       coalesce(doc ->> '$.language', 'en') AS language,
       coalesce(doc ->> '$.emotion', 'happy') AS emotion,
       CASE WHEN doc IS NULL THEN 'body' WHEN speed IS NULL THEN 'speed'
            WHEN pitch IS NULL THEN 'pitch' WHEN volume IS NULL THEN 'volume'
            WHEN text IS NULL THEN 'text' END AS bad_field
FROM bodies
JOIN (SELECT call_id,
             max(amount) FILTER (control = 'speed') AS speed,
             max(amount) FILTER (control = 'pitch') AS pitch,
             trunc(max(amount) FILTER (control = 'volume'))::BIGINT AS volume
      FROM controls GROUP BY call_id) USING (call_id)
