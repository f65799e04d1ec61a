-- Items and money per restaurant visit, by the month in which the visit began.
WITH v AS (
  SELECT visit_id, CAST(date_trunc('month', min(visit_time)) AS DATE) AS month, count(*) AS n,
         sum((SELECT sum(price) FROM menu m WHERE m.product_id = i.product_id)) AS amount
  FROM visit_items i GROUP BY visit_id
)
SELECT month, count(*) AS n_visits, CAST(sum(n) AS BIGINT) AS n_items, sum(n) / count(*) AS items_per_visit,
       max(n) AS largest_visit, coalesce(sum(amount), 0) / count(*) AS amount_per_visit
FROM v GROUP BY month
