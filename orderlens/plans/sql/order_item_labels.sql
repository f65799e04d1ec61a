-- One readable label per clean line.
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
),
names AS (
  SELECT topping_id, min(trim(topping_name, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS topping_name
  FROM pizza_toppings
  GROUP BY topping_id
),
lid AS (SELECT row_number() OVER () AS rid, * FROM lines),
ex AS (
  SELECT rid, string_agg(coalesce(n.topping_name, CAST(e.id AS VARCHAR)), ', ' ORDER BY e.pos) AS s
  FROM (SELECT rid, unnest(exclusions) AS id, unnest(generate_series(1, len(exclusions))) AS pos FROM lid) e
  LEFT JOIN names n ON n.topping_id = e.id
  GROUP BY rid
),
ext AS (
  SELECT rid, string_agg(coalesce(n.topping_name, CAST(e.id AS VARCHAR)), ', ' ORDER BY e.pos) AS s
  FROM (SELECT rid, unnest(extras) AS id, unnest(generate_series(1, len(extras))) AS pos FROM lid) e
  LEFT JOIN names n ON n.topping_id = e.id
  GROUP BY rid
)
SELECT lid.order_id,
       coalesce(p.pizza_name, CAST(lid.pizza_id AS VARCHAR))
         || coalesce(' - Exclude ' || ex.s, '') || coalesce(' - Extra ' || ext.s, '') AS label
FROM lid
LEFT JOIN products p USING (pizza_id)
LEFT JOIN ex USING (rid)
LEFT JOIN ext USING (rid)
