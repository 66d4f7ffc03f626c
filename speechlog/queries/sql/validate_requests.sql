SELECT request_no,
       length(regexp_replace(coalesce(text, ''),
           '^[\t-\r\x{2028}\x{2029}\x{FEFF}\p{Zs}]+|[\t-\r\x{2028}\x{2029}\x{FEFF}\p{Zs}]+$',
           '', 'g'))::INT AS trimmed_length,
       if(coalesce(text, '') = '', 'text_required', 'accepted') AS server_verdict,
       if(trimmed_length = 0, 'text_required', 'accepted') AS page_verdict,
       if(trimmed_length > 500, 'too_long', page_verdict) AS legacy_verdict
FROM speech_requests
