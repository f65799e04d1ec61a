-- Customers with several member rows.
SELECT trim(customer_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS customer_id, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT join_date) AS BIGINT) AS n_dates, min(join_date) AS first_join
FROM members
GROUP BY 1
HAVING count(*) > 1
