-- Distinct orders of the raw order lines.
SELECT CAST(count(DISTINCT order_id) AS BIGINT) AS n_orders FROM customer_orders
