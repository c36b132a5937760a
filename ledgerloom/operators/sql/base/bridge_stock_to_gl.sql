-- Completed stock moves paired with their valuation ledger lines.
SELECT s.stock_move_key, s.stock_move_id, s.source_company, s.product_id, s.product_sku, s.movement_type,
       s.quantity_actual, s.movement_value AS stock_move_value, s.scheduled_date, g.gl_line_key,
       g.gl_line_id, g.move_key, g.move_name AS journal_entry, g.posting_date, g.account_key,
       g.account_code, g.account_name, g.account_type, g.financial_statement_section, g.debit,
       g.credit, g.balance
FROM fct_stock_movements s
JOIN fct_general_ledger g ON g.source_company = s.source_company AND g.stock_move_id = s.stock_move_id
