-- One row per product and recipe ingredient id.
WITH recipes AS (
  SELECT DISTINCT pizza_id, topping_id
  FROM (SELECT pizza_id, unnest(list_transform(list_filter(list_transform(string_split(coalesce(toppings, ''), ','), lambda t: trim(t, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), lambda t: regexp_full_match(t, '[0-9]+')), lambda t: CAST(t AS BIGINT))) AS topping_id FROM pizza_recipes)
)
SELECT * FROM recipes
