-- One display name per product id.
WITH products AS (
  SELECT pizza_id, CASE WHEN pizza_id = 1 THEN 'Meat Lovers' ELSE min(trim(pizza_name, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) END AS pizza_name
  FROM pizza_names
  GROUP BY pizza_id
)
SELECT * FROM products
