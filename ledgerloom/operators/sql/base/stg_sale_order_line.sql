-- Staged order lines: latest version, no filter.
SELECT md5(coalesce(source_company, '_dbt_utils_surrogate_key_null_') || '-' || coalesce(CAST(id AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS order_line_key,
       id AS order_line_id, source_company, order_id AS sale_order_id, product_id,
       product_uom AS unit_of_measure_id, product_uom_qty AS quantity_ordered,
       qty_delivered AS quantity_delivered, qty_invoiced AS quantity_invoiced,
       qty_to_invoice AS quantity_to_invoice, price_unit AS unit_price, discount AS discount_percent,
       price_subtotal AS subtotal, price_tax AS tax_amount, price_total AS total_amount,
       state AS line_state, invoice_status AS line_invoice_status, name AS line_description,
       sequence AS line_sequence, create_date AS created_at, write_date AS updated_at
FROM (SELECT * FROM sale_order_line
      QUALIFY row_number() OVER (PARTITION BY source_company, id ORDER BY write_date DESC) = 1)
