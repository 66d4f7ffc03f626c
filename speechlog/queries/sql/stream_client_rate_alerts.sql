SELECT client_ip, to_timestamp(epoch_us(received_at) // 60000000 * 60) AS window_start,
       count(*) AS calls, list(received_at ORDER BY received_at)[11] AS exceeded_at
FROM answered_calls WHERE client_ip IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 10
