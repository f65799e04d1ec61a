-- One summary row per delivery customer.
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
priced AS (
  SELECT lines.*, p.pizza_name, CASE WHEN p.pizza_id IS NULL THEN 0 WHEN p.pizza_name = 'Vegetarian' THEN 10 ELSE 12 END AS price
  FROM lines LEFT JOIN products p USING (pizza_id)
),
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
pd AS (
  SELECT priced.*, order_id IN (SELECT order_id FROM delivered) AS is_delivered FROM priced
)
SELECT customer_id,
       CAST(count(DISTINCT order_id) AS BIGINT) AS n_orders,
       CAST(count(*) AS BIGINT) AS n_items,
       CAST(count(*) FILTER (WHERE is_delivered) AS BIGINT) AS n_delivered_items,
       CAST(coalesce(sum(price) FILTER (WHERE is_delivered), 0) AS BIGINT) AS amount,
       min(order_time) AS first_order_time,
       max(order_time) AS last_order_time
FROM pd
GROUP BY customer_id
