-- Valued moves in or out of main stock that have no valuation line.
SELECT s.source_company, s.stock_move_id, s.product_id, s.movement_type, s.movement_value, s.scheduled_date
FROM fct_stock_movements s
WHERE s.movement_value IS NOT NULL AND s.movement_value <> 0
  AND (coalesce(s.source_location_id = 12, false) <> coalesce(s.destination_location_id = 12, false))
  AND NOT EXISTS (SELECT 1 FROM fct_general_ledger g
                  WHERE g.source_company = s.source_company AND g.stock_move_id = s.stock_move_id)
