-- Total menu price of each customer's matched purchases.
WITH p AS (
  SELECT trim(customer_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS customer_id,
         order_date, product_id
  FROM purchases
),
mp AS (
  SELECT p.customer_id, p.order_date, p.product_id, menu.product_name, menu.price
  FROM p JOIN menu ON p.product_id = menu.product_id
)
SELECT customer_id, CAST(sum(price) AS BIGINT) AS total_spent
FROM mp
GROUP BY customer_id
