-- Ingredients used in delivered lines: recipe minus exclusions, plus extras.
WITH lines_raw AS (
  SELECT order_id, customer_id, pizza_id,
         list_transform(list_filter(list_transform(string_split(coalesce(exclusions, ''), ','), lambda t: trim(t, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), lambda t: regexp_full_match(t, '[0-9]+')), lambda t: CAST(t AS BIGINT)) AS exclusions,
         list_transform(list_filter(list_transform(string_split(coalesce(extras, ''), ','), lambda t: trim(t, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), lambda t: regexp_full_match(t, '[0-9]+')), lambda t: CAST(t AS BIGINT)) AS extras,
         order_time
  FROM customer_orders
),
lines AS (SELECT DISTINCT * FROM lines_raw),
ro AS (
  SELECT order_id, runner_id,
         trim(pickup_time, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS p, trim(distance, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS d,
         trim(duration, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS u, trim(cancellation, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS c
  FROM runner_orders
),
ro2 AS (
  SELECT *, coalesce(p = 'null', false) OR coalesce(d = 'null', false) OR coalesce(u = 'null', false) AS any_null
  FROM ro
),
deliveries AS (
  SELECT DISTINCT order_id, runner_id,
         CASE WHEN NOT any_null AND regexp_full_match(p, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(p, '%Y-%m-%d %H:%M:%S') END AS pickup_time,
         CASE WHEN NOT any_null THEN CAST(nullif(regexp_extract(d, '^([0-9]*\.?[0-9]+)', 1), '') AS DOUBLE) END AS distance,
         CASE WHEN NOT any_null AND regexp_extract(u, '^([0-9]+)', 1) <> ''
              THEN TRY_CAST(regexp_extract(u, '^([0-9]+)', 1) AS INTEGER) END AS duration,
         CASE WHEN c NOT IN ('', 'null') THEN c END AS cancellation
  FROM ro2
),
delivered AS (SELECT DISTINCT order_id FROM deliveries WHERE cancellation IS NULL),
dl AS (SELECT * FROM lines WHERE order_id IN (SELECT order_id FROM delivered)),
recipes AS (
  SELECT DISTINCT pizza_id, topping_id
  FROM (SELECT pizza_id, unnest(list_transform(list_filter(list_transform(string_split(coalesce(toppings, ''), ','), lambda t: trim(t, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), lambda t: regexp_full_match(t, '[0-9]+')), lambda t: CAST(t AS BIGINT))) AS topping_id FROM pizza_recipes)
),
names AS (
  SELECT topping_id, min(trim(topping_name, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS topping_name
  FROM pizza_toppings
  GROUP BY topping_id
),
std AS (
  SELECT r.topping_id, count(*) AS n
  FROM dl JOIN recipes r USING (pizza_id)
  WHERE NOT list_contains(dl.exclusions, r.topping_id)
  GROUP BY r.topping_id
),
ext AS (SELECT topping_id, count(*) AS n FROM (SELECT unnest(extras) AS topping_id FROM dl) GROUP BY topping_id),
tot AS (SELECT topping_id, sum(n) AS n FROM (SELECT * FROM std UNION ALL SELECT * FROM ext) GROUP BY topping_id)
SELECT t.topping_id, names.topping_name, CAST(t.n AS BIGINT) AS n
FROM tot t LEFT JOIN names USING (topping_id)
WHERE t.n > 0
