-- One summary row per registered courier.
WITH reg AS (SELECT runner_id, min(registration_date) AS registration_date FROM runners GROUP BY runner_id),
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
st AS (
  SELECT runner_id,
         count(DISTINCT order_id) AS n_assigned,
         count(DISTINCT CASE WHEN cancellation IS NULL THEN order_id END) AS n_delivered,
         CAST(CAST(sum(CASE WHEN cancellation IS NULL THEN CAST(distance AS DECIMAL(26,10)) END) AS VARCHAR) AS DOUBLE) AS total_km,
         CAST(sum(CASE WHEN cancellation IS NULL THEN CASE WHEN distance IS NOT NULL AND duration IS NOT NULL AND duration > 0 THEN (CAST(CAST(distance AS DECIMAL(26,10)) * 10000000000 AS HUGEINT) * 6000000000) // duration END END) AS HUGEINT) AS f,
         CAST(count(CASE WHEN cancellation IS NULL THEN CASE WHEN distance IS NOT NULL AND duration IS NOT NULL AND duration > 0 THEN (CAST(CAST(distance AS DECIMAL(26,10)) * 10000000000 AS HUGEINT) * 6000000000) // duration END END) AS HUGEINT) AS ns,
         count(*) FILTER (WHERE cancellation IS NULL) AS ok,
         count(*) AS nr
  FROM deliveries
  WHERE runner_id IS NOT NULL
  GROUP BY runner_id
)
SELECT reg.runner_id, reg.registration_date,
       CAST(coalesce(n_assigned, 0) AS BIGINT) AS n_assigned,
       CAST(coalesce(n_delivered, 0) AS BIGINT) AS n_delivered,
       total_km,
       CASE WHEN ns > 0 THEN CAST(sign(f) * ((200 * abs(f) + (ns * CAST(1000000000000000000 AS HUGEINT))) // (2 * (ns * CAST(1000000000000000000 AS HUGEINT)))) AS DOUBLE) / 100 END AS avg_kmh,
       CASE WHEN nr > 0 THEN CAST((200 * ok + nr) // (2 * nr) AS DOUBLE) END AS pct
FROM reg LEFT JOIN st USING (runner_id)
