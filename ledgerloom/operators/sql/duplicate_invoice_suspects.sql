-- Posted customer invoices with the same company, partner and total within three days.
SELECT a.source_company, a.partner_id, a.move_id AS first_move_id, b.move_id AS second_move_id, a.amount_total,
       CAST(abs(b.invoice_date - a.invoice_date) AS INTEGER) AS days_apart
FROM stg_account_move a
JOIN stg_account_move b
  ON b.source_company = a.source_company AND b.partner_id = a.partner_id AND b.amount_total = a.amount_total
 AND a.move_id < b.move_id AND abs(b.invoice_date - a.invoice_date) <= 3
WHERE a.move_type = 'out_invoice' AND b.move_type = 'out_invoice'
  AND a.invoice_date IS NOT NULL AND b.invoice_date IS NOT NULL
