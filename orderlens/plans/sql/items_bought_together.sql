-- Pairs of menu items in one visit, with their shares and lift.
WITH i AS (
  SELECT DISTINCT visit_id, product_name AS item FROM visit_items JOIN menu USING (product_id)
), n AS (
  SELECT item, count(*) AS n FROM i GROUP BY item
), pairs AS (
  SELECT a.item AS item_a, b.item AS item_b, count(*) AS n_visits
  FROM i a JOIN i b ON a.visit_id = b.visit_id AND a.item < b.item GROUP BY ALL
)
SELECT item_a, item_b, n_visits, n_visits / a.n AS share_a, n_visits / b.n AS share_b,
       n_visits * (SELECT count(DISTINCT visit_id) FROM i) / (a.n * b.n) AS lift
FROM pairs JOIN n a ON a.item = item_a JOIN n b ON b.item = item_b
