-- Deliveries by the home area that the courier had on the day of the order.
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
),
days AS (SELECT order_id, CAST(min(order_time) AS DATE) AS day FROM customer_orders GROUP BY order_id),
entries AS (
  SELECT runner_id, registration_date AS since, min(area) AS area
  FROM (SELECT runner_id, registration_date, trim(area, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS area FROM runner_areas)
  WHERE registration_date IS NOT NULL AND area <> ''
  GROUP BY ALL
),
placed AS (
  SELECT coalesce(
           (SELECT arg_max(e.area, e.since) FROM entries e WHERE e.runner_id = d.runner_id AND e.since <= days.day),
           (SELECT arg_min(e.area, e.since) FROM entries e WHERE e.runner_id = d.runner_id)) AS area,
         d.cancellation IS NULL AS ok,
         CASE WHEN d.cancellation IS NULL AND d.duration > 0 THEN d.distance * 60 / d.duration END AS kmh
  FROM deliveries d LEFT JOIN days USING (order_id)
)
SELECT area, count(*) AS n_assigned, count(*) FILTER (ok) AS n_delivered,
       100.0 * count(*) FILTER (ok) / count(*) AS pct, avg(kmh) AS avg_kmh
FROM placed
GROUP BY area
