-- Orders paired with every ledger line of their customer invoices.
SELECT o.sale_order_key, o.sale_order_id, o.order_number, o.source_company, o.order_date,
       o.amount_total AS order_total, o.order_state, g.gl_line_key, g.gl_line_id, g.move_key,
       g.move_name, g.move_type, g.posting_date, g.account_key, g.account_code, g.account_name,
       g.account_type, g.financial_statement_section, g.debit, g.credit, g.balance, g.product_id,
       g.partner_id
FROM stg_sale_order o
JOIN fct_general_ledger g
  ON g.source_company = o.source_company AND g.invoice_origin = o.order_number
 AND g.move_type = 'out_invoice'
