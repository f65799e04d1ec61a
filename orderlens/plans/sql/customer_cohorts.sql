-- Customers by month of first purchase: how many buy in each month, and their spend.
WITH p AS (
  SELECT trim(customer_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month, price
  FROM purchases LEFT JOIN menu USING (product_id)
), c AS (
  SELECT customer_id, min(month) AS cohort FROM p GROUP BY ALL
), sizes AS (
  SELECT cohort, count(*) AS cohort_size FROM c GROUP BY ALL
)
SELECT cohort, month, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since, cohort_size,
       count(DISTINCT customer_id) AS n_customers, CAST(coalesce(sum(price), 0) AS BIGINT) AS amount
FROM p JOIN c USING (customer_id) JOIN sizes USING (cohort)
GROUP BY ALL
