-- Distinct customers of the raw order lines.
SELECT CAST(count(DISTINCT customer_id) AS BIGINT) AS n_customers FROM customer_orders
