-- Occurrences of each ingredient in exclusions.
WITH lines_raw AS (
  SELECT order_id, customer_id, pizza_id,
         list_transform(list_filter(list_transform(string_split(coalesce(exclusions, ''), ','), lambda t: trim(t, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), lambda t: regexp_full_match(t, '[0-9]+')), lambda t: CAST(t AS BIGINT)) AS exclusions,
         list_transform(list_filter(list_transform(string_split(coalesce(extras, ''), ','), lambda t: trim(t, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), lambda t: regexp_full_match(t, '[0-9]+')), lambda t: CAST(t AS BIGINT)) AS extras,
         order_time
  FROM customer_orders
),
lines AS (SELECT DISTINCT * FROM lines_raw),
names AS (
  SELECT topping_id, min(trim(topping_name, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS topping_name
  FROM pizza_toppings
  GROUP BY topping_id
),
e AS (SELECT unnest(exclusions) AS topping_id FROM lines)
SELECT e.topping_id, n.topping_name, CAST(count(*) AS BIGINT) AS n
FROM e LEFT JOIN names n USING (topping_id)
GROUP BY 1, 2
