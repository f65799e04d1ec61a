-- Orders with lines but no courier row.
SELECT order_id, min(customer_id) AS customer_id, min(order_time) AS order_time,
       CAST(count(*) AS BIGINT) AS n_lines
FROM customer_orders
WHERE order_id NOT IN (SELECT order_id FROM runner_orders WHERE order_id IS NOT NULL)
GROUP BY order_id
