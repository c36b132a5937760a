-- Posted customer invoices whose origin names no order of their company.
SELECT i.source_company, i.move_id, i.move_name, i.invoice_origin, i.amount_total
FROM stg_account_move i
WHERE i.move_type = 'out_invoice'
  AND NOT EXISTS (SELECT 1 FROM sale_order o WHERE o.source_company = i.source_company AND o.name = i.invoice_origin)
