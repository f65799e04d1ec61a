-- Purchased product ids missing from the menu.
SELECT product_id, CAST(count(*) AS BIGINT) AS n_rows
FROM purchases
WHERE product_id NOT IN (SELECT product_id FROM menu WHERE product_id IS NOT NULL)
GROUP BY product_id
