-- Raw courier rows stored more than once, exactly as typed.
SELECT order_id, runner_id, pickup_time, distance, duration, cancellation, CAST(count(*) AS BIGINT) AS n
FROM runner_orders
GROUP BY ALL
HAVING count(*) > 1
