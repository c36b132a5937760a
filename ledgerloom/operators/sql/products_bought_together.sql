-- Pairs of products that share confirmed orders.
WITH bought AS (
  SELECT DISTINCT o.source_company, o.sale_order_id, l.product_id
  FROM stg_sale_order o JOIN stg_sale_order_line l ON l.source_company = o.source_company AND l.sale_order_id = o.sale_order_id
  WHERE o.order_state IN ('sale', 'done') AND l.product_id IS NOT NULL AND l.line_state IS DISTINCT FROM 'cancel'),
sold AS (SELECT source_company, product_id, count(*) AS orders FROM bought GROUP BY ALL),
totals AS (SELECT source_company, count(DISTINCT sale_order_id) AS orders FROM bought GROUP BY ALL),
pairs AS (
  SELECT a.source_company, a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together
  FROM bought a JOIN bought b ON b.source_company = a.source_company AND b.sale_order_id = a.sale_order_id AND b.product_id > a.product_id
  GROUP BY ALL)
SELECT p.*, a.orders AS orders_a, b.orders AS orders_b,
       CAST(p.orders_together AS DOUBLE) * t.orders / (CAST(a.orders AS DOUBLE) * b.orders) AS lift
FROM pairs p
JOIN sold a ON a.source_company = p.source_company AND a.product_id = p.product_a
JOIN sold b ON b.source_company = p.source_company AND b.product_id = p.product_b
JOIN totals t ON t.source_company = p.source_company
