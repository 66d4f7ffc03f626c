SELECT agent AS user_agent, reason, count(*) AS calls, max(received_at) AS last_seen,
       count(*) / sum(count(*)) OVER (PARTITION BY agent) AS share
FROM (SELECT received_at, coalesce(user_agent, 'unknown') AS agent,
             CASE WHEN bad_field IS NOT NULL THEN 'bad_' || bad_field
                  WHEN text = '' THEN 'text_required' END AS reason
      FROM parsed_calls)
GROUP BY agent, reason QUALIFY reason IS NOT NULL
