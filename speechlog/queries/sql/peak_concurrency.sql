-- The peak of an hour is reached as it begins or as one of its calls does.
WITH flights AS (
    SELECT call_id, epoch_us(received_at) AS began, epoch_us(finished_at) AS ended,
           unnest(range(began // 3600000000 * 3600000000, ended, 3600000000)) AS hour
    FROM answered_calls WHERE finished_at > received_at
), moments AS (
    SELECT a.hour, count(*) AS in_flight
    FROM flights a JOIN flights b
      ON a.hour = b.hour AND greatest(a.began, a.hour) BETWEEN b.began AND b.ended - 1
    GROUP BY a.hour, a.call_id
)
SELECT to_timestamp(hour // 1000000) AS hour_start, count(*) AS calls,
       max(in_flight) AS peak_in_flight,
       greatest(3, least(100, (max(in_flight) + 3) // 4))::INT AS replicas_needed
FROM moments GROUP BY hour
