-- Recipe ingredient names per product in id order.
WITH recipes AS (
  SELECT DISTINCT pizza_id, topping_id
  FROM (SELECT pizza_id, unnest(list_transform(list_filter(list_transform(string_split(coalesce(toppings, ''), ','), lambda t: trim(t, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), lambda t: regexp_full_match(t, '[0-9]+')), lambda t: CAST(t AS BIGINT))) AS topping_id FROM pizza_recipes)
),
names AS (
  SELECT topping_id, min(trim(topping_name, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS topping_name
  FROM pizza_toppings
  GROUP BY topping_id
)
SELECT r.pizza_id,
       string_agg(coalesce(n.topping_name, CAST(r.topping_id AS VARCHAR)), ', ' ORDER BY r.topping_id) AS ingredients
FROM recipes r LEFT JOIN names n USING (topping_id)
GROUP BY r.pizza_id
