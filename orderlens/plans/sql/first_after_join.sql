-- Members' matched purchases on their first purchase day after the join day.
WITH p AS (
  SELECT trim(customer_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS customer_id,
         order_date, product_id
  FROM purchases
),
mp AS (
  SELECT p.customer_id, p.order_date, p.product_id, menu.product_name, menu.price
  FROM p JOIN menu ON p.product_id = menu.product_id
),
m AS (
  SELECT trim(customer_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS customer_id,
         min(join_date) AS join_date
  FROM members
  WHERE join_date IS NOT NULL
  GROUP BY 1
),
mm AS (
  SELECT mp.*, m.join_date FROM mp JOIN m ON mp.customer_id = m.customer_id
)
SELECT customer_id, order_date, product_name
FROM mm
WHERE order_date > join_date
QUALIFY order_date = min(order_date) OVER (PARTITION BY customer_id)
