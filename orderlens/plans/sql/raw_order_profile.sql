-- Per column of the raw order-line table: type, rows, NULLs, sentinels.
SELECT 'order_id' AS column_name, 'bigint' AS data_type, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS n_null, CAST(0 AS BIGINT) AS n_sentinel
FROM customer_orders
UNION ALL
SELECT 'customer_id' AS column_name, 'bigint' AS data_type, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS n_null, CAST(0 AS BIGINT) AS n_sentinel
FROM customer_orders
UNION ALL
SELECT 'pizza_id' AS column_name, 'bigint' AS data_type, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE pizza_id IS NULL) AS BIGINT) AS n_null, CAST(0 AS BIGINT) AS n_sentinel
FROM customer_orders
UNION ALL
SELECT 'exclusions' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE exclusions IS NULL) AS BIGINT) AS n_null, CAST(count(*) FILTER (WHERE trim(exclusions, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) IN ('', 'null')) AS BIGINT) AS n_sentinel
FROM customer_orders
UNION ALL
SELECT 'extras' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE extras IS NULL) AS BIGINT) AS n_null, CAST(count(*) FILTER (WHERE trim(extras, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) IN ('', 'null')) AS BIGINT) AS n_sentinel
FROM customer_orders
UNION ALL
SELECT 'order_time' AS column_name, 'timestamp_ntz' AS data_type, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE order_time IS NULL) AS BIGINT) AS n_null, CAST(0 AS BIGINT) AS n_sentinel
FROM customer_orders
