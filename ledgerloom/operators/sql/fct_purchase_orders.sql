-- Purchase orders that are not cancelled, with vendor and receipts.
WITH current_orders AS (
  SELECT * FROM purchase_order
  QUALIFY row_number() OVER (PARTITION BY source_company, id ORDER BY write_date DESC) = 1)
SELECT md5(o.source_company || '-' || CAST(o.id AS VARCHAR)) AS purchase_order_key, o.id AS purchase_order_id,
       o.source_company, o.name AS order_number,
       md5(o.source_company || '-' || coalesce(CAST(o.partner_id AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS vendor_key,
       o.partner_id AS vendor_id,
       (SELECT max(p.partner_name) FROM stg_res_partner p
        WHERE p.source_company = o.source_company AND p.partner_id = o.partner_id) AS vendor_name,
       o.state AS order_state, o.invoice_status, o.date_order AS order_date,
       CAST(date_trunc('month', o.date_order) AS DATE) AS order_month, o.date_planned AS planned_date,
       o.amount_untaxed, o.amount_tax, o.amount_total,
       count(m.stock_move_id) AS receipt_count, coalesce(sum(m.movement_value), 0) AS received_value,
       min(m.scheduled_date) AS first_receipt, max(m.scheduled_date) AS last_receipt
FROM current_orders o
LEFT JOIN fct_stock_movements m
  ON m.source_company = o.source_company AND m.origin = o.name AND m.movement_type = 'Incoming'
WHERE o.state <> 'cancel'
GROUP BY ALL
