-- Per courier, mean clock minute of pickup, 2 dp half up.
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
deliveries AS (
  SELECT DISTINCT order_id, runner_id,
         CASE WHEN NOT any_null AND regexp_full_match(p, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(p, '%Y-%m-%d %H:%M:%S') END AS pickup_time,
         CASE WHEN NOT any_null THEN CAST(nullif(regexp_extract(d, '^([0-9]*\.?[0-9]+)', 1), '') AS DOUBLE) END AS distance,
         CASE WHEN NOT any_null AND regexp_extract(u, '^([0-9]+)', 1) <> ''
              THEN TRY_CAST(regexp_extract(u, '^([0-9]+)', 1) AS INTEGER) END AS duration,
         CASE WHEN c NOT IN ('', 'null') THEN c END AS cancellation
  FROM ro2
)
SELECT runner_id, CAST(sign(sum(minute(pickup_time))) * ((200 * abs(sum(minute(pickup_time))) + (count(*))) // (2 * (count(*)))) AS DOUBLE) / 100 AS avg_minute
FROM deliveries
WHERE runner_id IS NOT NULL AND pickup_time IS NOT NULL
GROUP BY runner_id
