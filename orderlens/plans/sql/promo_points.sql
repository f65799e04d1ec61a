-- Members' points through 2021-01-31: double in the first week after joining,
-- otherwise double for sushi.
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
SELECT customer_id,
       CAST(sum(price * 10 * CASE
                 WHEN order_date >= join_date AND order_date < join_date + 7 THEN 2
                 WHEN product_name = 'sushi' THEN 2
                 ELSE 1 END) AS BIGINT) AS points
FROM mm
WHERE order_date <= DATE '2021-01-31'
GROUP BY customer_id
