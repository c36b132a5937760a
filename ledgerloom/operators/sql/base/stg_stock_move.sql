-- Staged stock moves: latest version, state not NULL and not cancel.
SELECT md5(coalesce(source_company, '_dbt_utils_surrogate_key_null_') || '-' || coalesce(CAST(id AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS stock_move_key,
       id AS stock_move_id, source_company, name AS move_name, reference, product_id,
       product_uom AS unit_of_measure_id, product_uom_qty AS quantity, quantity_done,
       location_id AS source_location_id, location_dest_id AS destination_location_id, picking_id,
       picking_type_id, state AS move_state, date AS scheduled_date, date_deadline,
       create_date AS created_at, write_date AS updated_at, price_unit, origin,
       group_id AS procurement_group_id, company_id
FROM (SELECT * FROM stock_move
      QUALIFY row_number() OVER (PARTITION BY source_company, id ORDER BY write_date DESC) = 1)
WHERE state <> 'cancel'
