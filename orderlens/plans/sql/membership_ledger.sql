-- Every matched purchase with Y from the join day on, else N.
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
l AS (
  SELECT mp.customer_id, mp.order_date, mp.product_name, mp.price,
         CASE WHEN m.join_date IS NOT NULL AND mp.order_date >= m.join_date THEN 'Y' ELSE 'N' END AS membership
  FROM mp LEFT JOIN m ON mp.customer_id = m.customer_id
)
SELECT * FROM l
