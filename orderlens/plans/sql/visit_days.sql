-- Distinct purchase dates per customer, on the menu or not.
WITH p AS (
  SELECT trim(customer_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS customer_id,
         order_date, product_id
  FROM purchases
)
SELECT customer_id, CAST(count(DISTINCT order_date) AS BIGINT) AS n_days
FROM p
GROUP BY customer_id
