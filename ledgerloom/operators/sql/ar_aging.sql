-- Open receivables per company, partner and due-date bucket as of 2024-12-31.
SELECT source_company, partner_id,
       CASE WHEN days <= 0 THEN 'current' WHEN days <= 30 THEN '1-30' WHEN days <= 60 THEN '31-60'
            WHEN days <= 90 THEN '61-90' ELSE 'over 90' END AS bucket,
       CAST(sum(amount_residual) AS DECIMAL(28, 2)) AS open_amount, count(*) AS lines
FROM (SELECT *, DATE '2024-12-31' - coalesce(due_date, posting_date) AS days FROM fct_general_ledger
      WHERE account_type = 'asset_receivable' AND posting_date <= DATE '2024-12-31'
        AND is_reconciled IS NOT TRUE AND amount_residual <> 0)
GROUP BY source_company, partner_id, bucket
