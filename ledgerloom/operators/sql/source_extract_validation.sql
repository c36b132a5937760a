-- Rows read, quarantined and accepted per extract and company.
WITH t AS (
  SELECT 'res_company' AS table_name, source_company, id, create_date, write_date FROM res_company
  UNION ALL SELECT 'account_account', source_company, id, create_date, write_date FROM account_account
  UNION ALL SELECT 'res_partner', source_company, id, create_date, write_date FROM res_partner
  UNION ALL SELECT 'product_product', source_company, id, create_date, write_date FROM product_product
  UNION ALL SELECT 'sale_order', source_company, id, create_date, write_date FROM sale_order
  UNION ALL SELECT 'sale_order_line', source_company, id, create_date, write_date FROM sale_order_line
  UNION ALL SELECT 'stock_move', source_company, id, create_date, write_date FROM stock_move
  UNION ALL SELECT 'account_move', source_company, id, create_date, write_date FROM account_move
  UNION ALL SELECT 'account_move_line', source_company, id, create_date, write_date FROM account_move_line)
SELECT table_name, source_company, count(*) AS rows_read,
       count(*) FILTER (WHERE id IS NULL OR source_company IS NULL
                          OR source_company NOT IN ('kestrel', 'lumen', 'quarry', 'tundra')
                          OR create_date IS NULL OR write_date IS NULL) AS rows_quarantined,
       count(*) FILTER (WHERE NOT (id IS NULL OR source_company IS NULL
                          OR source_company NOT IN ('kestrel', 'lumen', 'quarry', 'tundra')
                          OR create_date IS NULL OR write_date IS NULL)) AS rows_accepted
FROM t GROUP BY table_name, source_company
