-- What the hosted stand-in engine makes of each queued request.
SELECT *,
       CASE WHEN coalesce(text, '') = '' THEN 'Text required'
            WHEN language NOT IN ('en', 'hi', 'te', 'es', 'fr', 'de', 'ja', 'zh')
            THEN 'Speech generation failed'
            WHEN 8 * strlen(styled_text) <= 100 THEN 'MP3 file not created' END AS error,
       CASE WHEN error IS NULL THEN 8 * strlen(styled_text) END AS size_bytes,
       CASE WHEN error IS NULL THEN sha256(repeat(styled_text, 8)) END AS audio_sha256
FROM styled_requests
