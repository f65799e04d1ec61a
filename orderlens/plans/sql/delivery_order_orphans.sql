-- Courier rows of orders without any line.
SELECT order_id, CAST(count(*) AS BIGINT) AS n_rows
FROM runner_orders
WHERE order_id IS NOT NULL
  AND order_id NOT IN (SELECT order_id FROM customer_orders WHERE order_id IS NOT NULL)
GROUP BY order_id
