-- Completed stock movements, without the build timestamp.
SELECT m.stock_move_key, m.stock_move_id, m.source_company,
       md5(coalesce(m.source_company, '_dbt_utils_surrogate_key_null_') || '-' || coalesce(CAST(m.product_id AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS product_key,
       m.product_id, p.sku AS product_sku, m.move_name, m.reference, m.origin,
       m.quantity AS quantity_planned, m.quantity_done AS quantity_actual, m.source_location_id,
       m.destination_location_id,
       CASE WHEN m.source_location_id = 8 THEN 'Incoming'
            WHEN m.destination_location_id = 8 THEN 'Outgoing'
            ELSE 'Internal' END AS movement_type,
       m.picking_id, m.picking_type_id, m.price_unit,
       CAST(m.quantity_done * coalesce(m.price_unit, 0) AS DECIMAL(37, 8)) AS movement_value,
       m.move_state, m.scheduled_date, m.date_deadline,
       CAST(date_trunc('month', m.scheduled_date) AS DATE) AS movement_month,
       m.company_id, m.created_at, m.updated_at
FROM stg_stock_move m
LEFT JOIN stg_product_product p ON p.source_company = m.source_company AND p.product_id = m.product_id
WHERE m.move_state = 'done'
