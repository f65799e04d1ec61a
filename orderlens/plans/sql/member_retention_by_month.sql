-- Buyers per month and how many buy again in the next one, split by membership on the month's first day.
WITH m AS (
  SELECT DISTINCT trim(customer_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month
  FROM purchases
), joined AS (
  SELECT trim(customer_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS customer_id, min(join_date) AS join_date FROM members GROUP BY ALL
)
SELECT a.month,
       CASE WHEN j.join_date <= a.month THEN 'Y' ELSE 'N' END AS membership,
       count(*) AS n_customers,
       count(b.customer_id) AS n_returning
FROM m a
LEFT JOIN m b ON b.customer_id = a.customer_id AND b.month = a.month + INTERVAL 1 MONTH
LEFT JOIN joined j ON j.customer_id = a.customer_id
GROUP BY ALL
