-- Ledger lines behind order SO1003 in every company.
SELECT source_company, gl_line_key, order_number, account_code, debit, credit
FROM bridge_sales_to_gl
WHERE order_number = 'SO1003'
