-- Stored values that the cleaning of order lines and courier rows discards.
WITH ro AS (
  SELECT order_id, runner_id,
         trim(pickup_time, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS p, trim(distance, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS d,
         trim(duration, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS u, trim(cancellation, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS c
  FROM runner_orders
),
ro2 AS (
  SELECT *, coalesce(p = 'null', false) OR coalesce(d = 'null', false) OR coalesce(u = 'null', false) AS any_null
  FROM ro
),
tokens AS (
  SELECT order_id, 'exclusions' AS column_name, trim(unnest(string_split(exclusions, ',')), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS value FROM customer_orders
  UNION ALL
  SELECT order_id, 'extras' AS column_name, trim(unnest(string_split(extras, ',')), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS value FROM customer_orders
),
lost AS (
  SELECT * FROM tokens WHERE NOT regexp_full_match(value, '[0-9]+') OR TRY_CAST(value AS BIGINT) IS NULL
  UNION ALL
  SELECT order_id, 'pickup_time', p FROM ro2 WHERE any_null OR NOT (regexp_full_match(p, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(p, '%Y-%m-%d %H:%M:%S') IS NOT NULL)
  UNION ALL
  SELECT order_id, 'distance', d FROM ro2 WHERE any_null OR NOT (regexp_matches(d, '^([0-9]*\.?[0-9]+)'))
  UNION ALL
  SELECT order_id, 'duration', u FROM ro2 WHERE any_null OR NOT (TRY_CAST(regexp_extract(u, '^([0-9]+)', 1) AS INTEGER) IS NOT NULL)
)
SELECT order_id, column_name, value, count(*) AS n
FROM lost WHERE value NOT IN ('', 'null')
GROUP BY ALL
