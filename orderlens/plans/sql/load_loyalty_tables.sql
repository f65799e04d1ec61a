-- Loaded purchases: customer codes trimmed, every raw row kept.
WITH p AS (
  SELECT trim(customer_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS customer_id,
         order_date, product_id
  FROM purchases
)
SELECT customer_id, order_date, product_id FROM p
