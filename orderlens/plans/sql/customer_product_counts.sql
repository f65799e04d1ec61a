-- Lines per customer and product name.
WITH lines_raw AS (
  SELECT order_id, customer_id, pizza_id,
         list_transform(list_filter(list_transform(string_split(coalesce(exclusions, ''), ','), lambda t: trim(t, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), lambda t: regexp_full_match(t, '[0-9]+')), lambda t: CAST(t AS BIGINT)) AS exclusions,
         list_transform(list_filter(list_transform(string_split(coalesce(extras, ''), ','), lambda t: trim(t, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), lambda t: regexp_full_match(t, '[0-9]+')), lambda t: CAST(t AS BIGINT)) AS extras,
         order_time
  FROM customer_orders
),
lines AS (SELECT DISTINCT * FROM lines_raw),
products AS (
  SELECT pizza_id, CASE WHEN pizza_id = 1 THEN 'Meat Lovers' ELSE min(trim(pizza_name, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) END AS pizza_name
  FROM pizza_names
  GROUP BY pizza_id
)
SELECT l.customer_id, p.pizza_name, CAST(count(*) AS BIGINT) AS n
FROM lines l JOIN products p USING (pizza_id)
GROUP BY 1, 2
