-- Confirmed order lines not fully delivered or invoiced.
SELECT o.source_company, o.order_number, l.order_line_id, l.product_id,
       CAST(l.quantity_ordered - coalesce(l.quantity_delivered, 0) AS DECIMAL(19, 4)) AS open_delivery,
       CAST(l.quantity_ordered - coalesce(l.quantity_invoiced, 0) AS DECIMAL(19, 4)) AS open_invoice,
       CAST(CAST((l.quantity_ordered - coalesce(l.quantity_invoiced, 0)) * l.unit_price AS DECIMAL(24, 8))
            * CAST(100 - l.discount_percent AS DECIMAL(10, 4)) * CAST(0.01 AS DECIMAL(3, 2)) AS DECIMAL(38, 10)) AS open_value
FROM stg_sale_order_line l
JOIN stg_sale_order o ON o.source_company = l.source_company AND o.sale_order_id = l.sale_order_id
WHERE o.order_state IN ('sale', 'done') AND (l.line_state IS NULL OR l.line_state <> 'cancel')
  AND (l.quantity_ordered - coalesce(l.quantity_delivered, 0) > 0
       OR l.quantity_ordered - coalesce(l.quantity_invoiced, 0) > 0)
