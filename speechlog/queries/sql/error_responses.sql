WITH judged AS (
    SELECT call_id, service, served, text,
           if(service = 'current', bad_field IS NOT NULL, doc IS NULL OR text IS NULL) AS invalid,
           CASE WHEN NOT invalid AND text <> ''
                THEN if(finished_at IS NULL, 'no reply', engine_error) END AS message
    FROM (SELECT *, unnest(['current', 'legacy']) AS service FROM parsed_calls)
)
SELECT call_id, service, if(NOT invalid AND text = '', 400, 500) AS status,
       CASE WHEN invalid THEN 'Invalid request' WHEN text = '' THEN 'Text required'
            WHEN message IS NOT NULL
            THEN if(service = 'current', 'Speech generation failed: ', '') || message
            ELSE if(service = 'current', 'MP3 file not created', 'Audio conversion failed')
       END AS error,
       message AS engine_error
FROM judged WHERE invalid OR text = '' OR NOT served
