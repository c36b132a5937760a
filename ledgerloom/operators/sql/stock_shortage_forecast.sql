-- Products whose projected stock falls below zero on a day with planned moves.
WITH inside AS (SELECT DISTINCT source_company, id FROM stock_location WHERE usage = 'internal'),
moves AS (
  SELECT m.*, CAST(m.scheduled_date AS DATE) AS day,
         (SELECT count(*) FROM inside i WHERE i.source_company = m.source_company AND i.id = m.destination_location_id)
         - (SELECT count(*) FROM inside i WHERE i.source_company = m.source_company AND i.id = m.source_location_id) AS direction
  FROM stg_stock_move m),
on_hand AS (
  SELECT source_company, product_id, sum(direction * coalesce(quantity_done, 0)) AS held
  FROM moves WHERE move_state = 'done' GROUP BY ALL),
planned AS (
  SELECT source_company, product_id, day, direction, coalesce(quantity, 0) AS quantity
  FROM moves WHERE direction <> 0 AND move_state IN ('waiting', 'confirmed', 'assigned')),
projected AS (
  SELECT d.source_company, d.product_id, d.day, coalesce(any_value(h.held), 0) AS on_hand,
         coalesce(any_value(h.held), 0) + sum(p.direction * p.quantity) AS stock
  FROM (SELECT DISTINCT source_company, product_id, day FROM planned) d
  JOIN planned p ON p.source_company = d.source_company AND p.product_id = d.product_id AND p.day <= d.day
  LEFT JOIN on_hand h ON h.source_company = d.source_company AND h.product_id = d.product_id
  GROUP BY d.source_company, d.product_id, d.day)
SELECT source_company, product_id, any_value(on_hand) AS on_hand, min(day) FILTER (stock < 0) AS shortage_date,
       min(stock) AS lowest_quantity,
       (SELECT coalesce(sum(quantity), 0) FROM planned p WHERE p.source_company = x.source_company AND p.product_id = x.product_id AND direction > 0) AS planned_in,
       (SELECT coalesce(sum(quantity), 0) FROM planned p WHERE p.source_company = x.source_company AND p.product_id = x.product_id AND direction < 0) AS planned_out
FROM projected x
GROUP BY source_company, product_id
HAVING min(stock) < 0
