-- Buyers per calendar month and how many of them buy again the next month.
WITH m AS (
  SELECT DISTINCT trim(customer_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month
  FROM purchases
)
SELECT a.month,
       CAST(count(*) AS BIGINT) AS n_customers,
       CAST(count(b.customer_id) AS BIGINT) AS n_returning
FROM m a
LEFT JOIN m b ON b.customer_id = a.customer_id AND b.month = CAST(a.month + INTERVAL 1 MONTH AS DATE)
GROUP BY a.month
