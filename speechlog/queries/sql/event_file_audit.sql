WITH checked AS (
    SELECT *, CASE WHEN NOT ends_with(file_name, '.json') THEN 'ignored_name'
                   WHEN blank THEN 'empty' WHEN doc IS NULL THEN 'unreadable'
                   WHEN timestamp IS NULL OR length IS NULL
                     OR json_type(doc, '$.text') IS DISTINCT FROM 'VARCHAR' THEN 'incomplete'
              END AS fault
    FROM file_events
), traced AS (
    SELECT file_name, fault,
           CASE WHEN fault IS NULL AND string_id IS NOT NULL THEN
               nullif(first(file_name) OVER (PARTITION BY fault, string_id
                                             ORDER BY modified_at, file_name), file_name)
           END AS repeat_of
    FROM checked
)
SELECT file_name, coalesce(fault, if(repeat_of IS NULL, 'ok', 'repeat')) AS verdict, repeat_of
FROM traced
