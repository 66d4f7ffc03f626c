WITH activity AS (
    SELECT *, min(day) OVER (PARTITION BY client_ip) AS cohort_day
    FROM (SELECT client_ip, day FROM labelled_events
          UNION SELECT client_ip, make_timestamp(epoch_us(received_at))::DATE FROM api_calls)
    WHERE client_ip IS NOT NULL AND day IS NOT NULL
), cells AS (
    SELECT cohort_day, cohort_clients,
           unnest(range((SELECT max(day) FROM activity) - cohort_day + 1))::INT AS days_since
    FROM (SELECT cohort_day, count(DISTINCT client_ip) AS cohort_clients FROM activity GROUP BY 1)
)
SELECT c.cohort_day, days_since, cohort_clients, count(client_ip) AS active_clients,
       count(client_ip) / cohort_clients AS retention
FROM cells c LEFT JOIN activity a ON a.cohort_day = c.cohort_day AND day = c.cohort_day + days_since
GROUP BY 1, 2, 3
