-- Every version of every record with its period; UNION removes repeats.
WITH versions AS (
  SELECT 'res_company' AS table_name, source_company, id, write_date FROM res_company
  UNION
  SELECT 'account_account' AS table_name, source_company, id, write_date FROM account_account
  UNION
  SELECT 'res_partner' AS table_name, source_company, id, write_date FROM res_partner
  UNION
  SELECT 'product_product' AS table_name, source_company, id, write_date FROM product_product
  UNION
  SELECT 'sale_order' AS table_name, source_company, id, write_date FROM sale_order
  UNION
  SELECT 'sale_order_line' AS table_name, source_company, id, write_date FROM sale_order_line
  UNION
  SELECT 'stock_move' AS table_name, source_company, id, write_date FROM stock_move
  UNION
  SELECT 'account_move' AS table_name, source_company, id, write_date FROM account_move
  UNION
  SELECT 'account_move_line' AS table_name, source_company, id, write_date FROM account_move_line)
SELECT table_name, source_company, id, row_number() OVER w AS version, write_date AS valid_from,
       lead(write_date) OVER w AS valid_to, lead(write_date) OVER w IS NULL AS is_current
FROM versions WINDOW w AS (PARTITION BY table_name, source_company, id ORDER BY write_date)
