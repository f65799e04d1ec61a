-- Each customer's most bought names, ties kept.
WITH p AS (
  SELECT trim(customer_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS customer_id,
         order_date, product_id
  FROM purchases
),
mp AS (
  SELECT p.customer_id, p.order_date, p.product_id, menu.product_name, menu.price
  FROM p JOIN menu ON p.product_id = menu.product_id
),
c AS (
  SELECT customer_id, product_name, CAST(count(*) AS BIGINT) AS n
  FROM mp GROUP BY customer_id, product_name
)
SELECT customer_id, product_name, n
FROM c
QUALIFY n = max(n) OVER (PARTITION BY customer_id)
