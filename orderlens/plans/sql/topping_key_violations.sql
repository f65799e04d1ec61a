-- Ingredient ids that are NULL or on several rows.
SELECT topping_id, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT trim(topping_name, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS BIGINT) AS n_names
FROM pizza_toppings
GROUP BY topping_id
HAVING topping_id IS NULL OR count(*) > 1
