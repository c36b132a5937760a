-- Days to pay per customer from reconciled receivable invoice lines.
WITH inv AS (
  SELECT i.source_company, i.partner_id, i.move_id, i.debit,
         (SELECT max(o.posting_date) FROM fct_general_ledger o
          WHERE o.source_company = i.source_company AND o.matching_number = i.matching_number
            AND o.move_id <> i.move_id) - i.posting_date AS days
  FROM fct_general_ledger i
  WHERE i.move_type = 'out_invoice' AND i.account_type = 'asset_receivable' AND i.is_reconciled
    AND i.matching_number IS NOT NULL
)
SELECT source_company, partner_id, count(DISTINCT move_id) AS invoices, CAST(avg(days) AS DOUBLE) AS avg_days_to_pay,
       CAST(max(days) AS INTEGER) AS max_days_to_pay, CAST(sum(debit) AS DECIMAL(28, 2)) AS paid_amount
FROM inv WHERE days IS NOT NULL
GROUP BY source_company, partner_id
