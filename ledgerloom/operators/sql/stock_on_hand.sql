-- Net quantity per company, product and internal location from completed moves.
SELECT source_company, product_id, location_id, CAST(sum(qty) AS DECIMAL(28, 4)) AS quantity,
       max(scheduled_date) AS last_move
FROM (SELECT source_company, product_id, destination_location_id AS location_id, quantity_done AS qty, scheduled_date
      FROM stg_stock_move WHERE move_state = 'done' AND quantity_done IS NOT NULL
      UNION ALL
      SELECT source_company, product_id, source_location_id, -quantity_done, scheduled_date
      FROM stg_stock_move WHERE move_state = 'done' AND quantity_done IS NOT NULL)
WHERE location_id IS NOT NULL AND location_id NOT IN (8, 9)
GROUP BY source_company, product_id, location_id
HAVING sum(qty) <> 0
