WITH lags AS (
    SELECT max(second) OVER (ORDER BY epoch_us(arrived_at)
                             RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - second AS behind
    FROM unique_events WHERE second IS NOT NULL
)
SELECT *, late_events / (SELECT nullif(count(*), 0) FROM lags) AS late_share
FROM (SELECT *, (SELECT count(*) FROM lags WHERE behind > allowance_seconds) AS late_events
      FROM (SELECT unnest([0, 10, 60, 600, 3600, 86400]) AS allowance_seconds))
