-- Per order: delivered share, invoiced and paid amounts, furthest stage.
WITH lines AS (SELECT source_company, sale_order_id, sum(quantity_delivered) AS delivered, sum(quantity_ordered) AS ordered
               FROM stg_sale_order_line GROUP BY source_company, sale_order_id),
     bills AS (SELECT source_company, invoice_origin,
                      sum(CASE WHEN move_type = 'out_invoice' THEN amount_total ELSE -amount_total END) AS invoiced,
                      sum(CASE WHEN move_type = 'out_invoice' THEN amount_total ELSE -amount_total END)
                        FILTER (WHERE payment_state = 'paid') AS paid
               FROM stg_account_move WHERE move_type IN ('out_invoice', 'out_refund')
               GROUP BY source_company, invoice_origin),
     base AS (
       SELECT o.source_company, o.sale_order_id, o.order_number, o.amount_total, o.order_state,
              CASE WHEN l.ordered IS NOT NULL AND l.ordered <> 0
                   THEN CAST(l.delivered AS DOUBLE) / CAST(l.ordered AS DOUBLE) END AS delivered_qty_share,
              CAST(coalesce(b.invoiced, 0) AS DECIMAL(29, 2)) AS invoiced,
              CAST(coalesce(b.paid, 0) AS DECIMAL(29, 2)) AS paid
       FROM stg_sale_order o
       LEFT JOIN lines l ON l.source_company = o.source_company AND l.sale_order_id = o.sale_order_id
       LEFT JOIN bills b ON b.source_company = o.source_company AND b.invoice_origin = o.order_number)
SELECT source_company, sale_order_id, order_number, amount_total, delivered_qty_share, invoiced, paid,
       CASE WHEN invoiced > 0 AND paid = invoiced THEN 'paid'
            WHEN invoiced > 0 THEN 'invoiced'
            WHEN delivered_qty_share >= 1 THEN 'delivered'
            WHEN order_state IN ('sale', 'done') THEN 'confirmed'
            ELSE 'open' END AS stage
FROM base
