-- Ordered, received and invoiced quantity per confirmed purchase order and product.
WITH confirmed AS (
  SELECT * FROM (SELECT * FROM purchase_order
                 QUALIFY row_number() OVER (PARTITION BY source_company, id ORDER BY write_date DESC) = 1)
  WHERE state IN ('purchase', 'done')),
ordered AS (
  SELECT * FROM purchase_order_line
  QUALIFY row_number() OVER (PARTITION BY source_company, id ORDER BY write_date DESC) = 1),
sides AS (
  SELECT o.source_company, o.id, o.name, l.product_id, l.product_qty AS wanted, 0 AS got, l.qty_invoiced AS billed,
         l.price_subtotal AS wanted_value, 0 AS got_value
  FROM confirmed o JOIN ordered l ON l.source_company = o.source_company AND l.order_id = o.id
  UNION ALL
  SELECT o.source_company, o.id, o.name, m.product_id, 0, m.quantity_actual, 0, 0, m.movement_value
  FROM confirmed o JOIN fct_stock_movements m ON m.source_company = o.source_company AND m.origin = o.name
  WHERE m.movement_type = 'Incoming'),
summed AS (
  SELECT source_company, id AS purchase_order_id, name AS order_number, product_id,
         coalesce(sum(wanted), 0) AS ordered_quantity, coalesce(sum(got), 0) AS received_quantity,
         coalesce(sum(billed), 0) AS invoiced_quantity, coalesce(sum(wanted_value), 0) AS ordered_value,
         coalesce(sum(got_value), 0) AS received_value
  FROM sides GROUP BY ALL)
SELECT *, CASE WHEN invoiced_quantity > received_quantity THEN 'over-invoiced'
               WHEN received_quantity < ordered_quantity THEN 'to receive'
               WHEN invoiced_quantity < received_quantity THEN 'to invoice' ELSE 'matched' END AS status
FROM summed
