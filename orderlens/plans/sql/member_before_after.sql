-- Each member's matched items and spend before joining against from the join day on.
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
)
SELECT m.customer_id, m.join_date,
       CAST(count(CASE WHEN mp.order_date < m.join_date THEN 1 END) AS BIGINT) AS n_before,
       CAST(coalesce(sum(CASE WHEN mp.order_date < m.join_date THEN mp.price END), 0) AS BIGINT) AS spent_before,
       CAST(count(CASE WHEN mp.order_date >= m.join_date THEN 1 END) AS BIGINT) AS n_after,
       CAST(coalesce(sum(CASE WHEN mp.order_date >= m.join_date THEN mp.price END), 0) AS BIGINT) AS spent_after
FROM m LEFT JOIN mp ON mp.customer_id = m.customer_id
GROUP BY m.customer_id, m.join_date
