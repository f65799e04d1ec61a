-- One summary row per purchasing customer.
WITH p AS (
  SELECT trim(customer_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS customer_id,
         order_date, product_id
  FROM purchases
),
m AS (
  SELECT trim(customer_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS customer_id,
         min(join_date) AS join_date
  FROM members
  WHERE join_date IS NOT NULL
  GROUP BY 1
)
SELECT p.customer_id,
       CAST(count(*) AS BIGINT) AS n_purchases,
       CAST(count(DISTINCT p.order_date) AS BIGINT) AS n_days,
       min(p.order_date) AS first_order_date,
       max(p.order_date) AS last_order_date,
       CAST(sum(menu.price) AS BIGINT) AS total_spent,
       CAST(sum(menu.price * 10 * CASE WHEN menu.product_name = 'sushi' THEN 2 ELSE 1 END) AS BIGINT) AS points,
       max(m.join_date) AS join_date
FROM p
LEFT JOIN menu ON p.product_id = menu.product_id
LEFT JOIN m ON p.customer_id = m.customer_id
GROUP BY p.customer_id
