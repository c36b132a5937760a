-- Every issue meets the receipts whose units overlap its own in the product's queue.
WITH placed AS (
  SELECT m.*, coalesce(a.usage = 'internal', false) AS leaves, coalesce(b.usage = 'internal', false) AS enters
  FROM fct_stock_movements m
  LEFT JOIN (SELECT DISTINCT source_company, id, usage FROM stock_location) a
    ON a.source_company = m.source_company AND a.id = m.source_location_id
  LEFT JOIN (SELECT DISTINCT source_company, id, usage FROM stock_location) b
    ON b.source_company = m.source_company AND b.id = m.destination_location_id
  WHERE m.quantity_actual > 0),
queued AS (
  SELECT source_company, product_id, stock_move_id, leaves, quantity_actual AS quantity, coalesce(price_unit, 0) AS price,
         sum(quantity_actual) OVER (PARTITION BY source_company, product_id, leaves
                                    ORDER BY scheduled_date, stock_move_id ROWS UNBOUNDED PRECEDING) AS upto
  FROM placed WHERE leaves <> enters),
met AS (
  SELECT i.source_company, i.stock_move_id, i.product_id, i.quantity, r.price,
         CAST(least(i.upto, r.upto) - greatest(i.upto - i.quantity, r.upto - r.quantity) AS DECIMAL(18, 4)) AS units
  FROM queued i
  LEFT JOIN queued r ON NOT r.leaves AND r.source_company = i.source_company AND r.product_id IS NOT DISTINCT FROM i.product_id
    AND r.upto > i.upto - i.quantity AND r.upto - r.quantity < i.upto
  WHERE i.leaves)
SELECT source_company, stock_move_id, product_id, quantity, coalesce(sum(units) FILTER (price IS NOT NULL), 0) AS covered_quantity,
       coalesce(sum(units * price), 0) AS fifo_cost
FROM met GROUP BY source_company, stock_move_id, product_id, quantity
