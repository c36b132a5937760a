-- Open payables owed per company, vendor and due-date bucket as of 2024-12-31; an untracked
-- (zero) residual on an unreconciled, unmatched line means the whole balance is open.
SELECT source_company, partner_id,
       CASE WHEN days <= 0 THEN 'current' WHEN days <= 30 THEN '1-30' WHEN days <= 60 THEN '31-60'
            WHEN days <= 90 THEN '61-90' ELSE 'over 90' END AS bucket,
       CAST(sum(owed) AS DECIMAL(28, 2)) AS open_amount, count(*) AS lines
FROM (SELECT *, DATE '2024-12-31' - coalesce(due_date, posting_date) AS days,
             CASE WHEN amount_residual = 0 AND matching_number IS NULL THEN -balance ELSE -amount_residual END AS owed
      FROM fct_general_ledger
      WHERE account_type = 'liability_payable' AND posting_date <= DATE '2024-12-31'
        AND is_reconciled IS NOT TRUE)
WHERE owed <> 0
GROUP BY source_company, partner_id, bucket
