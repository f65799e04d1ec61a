-- Per courier, mean minutes from order to pickup, each order once.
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
pk AS (
  SELECT runner_id, order_id, min(pickup_time) AS pt
  FROM deliveries WHERE runner_id IS NOT NULL AND pickup_time IS NOT NULL
  GROUP BY runner_id, order_id
),
ot AS (SELECT order_id, min(order_time) AS t FROM lines GROUP BY order_id),
w AS (SELECT pk.runner_id, date_diff('second', ot.t, pk.pt) AS s FROM pk JOIN ot USING (order_id)),
a AS (SELECT runner_id, CAST(sum(s) AS HUGEINT) AS n, CAST(count(*) AS HUGEINT) AS k FROM w GROUP BY runner_id)
SELECT runner_id, CAST(sign(n) * ((200 * abs(n) + (60 * k)) // (2 * (60 * k))) AS DOUBLE) / 100 AS avg_minutes FROM a
