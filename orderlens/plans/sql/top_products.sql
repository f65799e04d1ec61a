-- The most bought menu name; ties to the least name.
WITH p AS (
  SELECT trim(customer_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS customer_id,
         order_date, product_id
  FROM purchases
),
mp AS (
  SELECT p.customer_id, p.order_date, p.product_id, menu.product_name, menu.price
  FROM p JOIN menu ON p.product_id = menu.product_id
)
SELECT product_name, CAST(count(*) AS BIGINT) AS n
FROM mp
GROUP BY product_name
ORDER BY n DESC, product_name
LIMIT 1
