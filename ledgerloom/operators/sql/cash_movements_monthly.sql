-- Cash in, out, net and closing balance per cash account and month.
SELECT source_company, account_code, posting_month, cash_in, cash_out, net_cash,
       CAST(sum(net_cash) OVER (PARTITION BY source_company, account_code ORDER BY posting_month) AS DECIMAL(38, 2)) AS closing_cash
FROM (SELECT source_company, account_code, posting_month, CAST(sum(debit) AS DECIMAL(28, 2)) AS cash_in,
             CAST(sum(credit) AS DECIMAL(28, 2)) AS cash_out,
             CAST(sum(debit) - sum(credit) AS DECIMAL(29, 2)) AS net_cash
      FROM fct_general_ledger WHERE account_type = 'asset_cash'
      GROUP BY source_company, account_code, posting_month)
