-- Per column of the raw courier table: type, rows, NULLs, sentinels.
SELECT 'order_id' AS column_name, 'bigint' AS data_type, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS n_null, CAST(0 AS BIGINT) AS n_sentinel
FROM runner_orders
UNION ALL
SELECT 'runner_id' AS column_name, 'bigint' AS data_type, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE runner_id IS NULL) AS BIGINT) AS n_null, CAST(0 AS BIGINT) AS n_sentinel
FROM runner_orders
UNION ALL
SELECT 'pickup_time' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE pickup_time IS NULL) AS BIGINT) AS n_null, CAST(count(*) FILTER (WHERE trim(pickup_time, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) IN ('', 'null')) AS BIGINT) AS n_sentinel
FROM runner_orders
UNION ALL
SELECT 'distance' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE distance IS NULL) AS BIGINT) AS n_null, CAST(count(*) FILTER (WHERE trim(distance, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) IN ('', 'null')) AS BIGINT) AS n_sentinel
FROM runner_orders
UNION ALL
SELECT 'duration' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE duration IS NULL) AS BIGINT) AS n_null, CAST(count(*) FILTER (WHERE trim(duration, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) IN ('', 'null')) AS BIGINT) AS n_sentinel
FROM runner_orders
UNION ALL
SELECT 'cancellation' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE cancellation IS NULL) AS BIGINT) AS n_null, CAST(count(*) FILTER (WHERE trim(cancellation, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) IN ('', 'null')) AS BIGINT) AS n_sentinel
FROM runner_orders
