-- Days sales outstanding per company and month from receivable balances and revenue.
SELECT source_company, posting_month,
       CAST(sum(ar_change) OVER (PARTITION BY source_company ORDER BY posting_month) AS DECIMAL(38, 2)) AS closing_receivable,
       revenue,
       CAST(day(last_day(posting_month)) AS INTEGER) AS days_in_month,
       CASE WHEN revenue > 0
            THEN CAST(sum(ar_change) OVER (PARTITION BY source_company ORDER BY posting_month) * 100 AS DOUBLE)
                 * day(last_day(posting_month)) / CAST(revenue * 100 AS DOUBLE) END AS dso
FROM (SELECT source_company, posting_month,
             coalesce(sum(debit - credit) FILTER (WHERE account_type = 'asset_receivable'), 0) AS ar_change,
             CAST(coalesce(sum(credit - debit) FILTER (WHERE financial_statement_section = 'Revenue'), 0) AS DECIMAL(29, 2)) AS revenue
      FROM fct_general_ledger
      WHERE account_type = 'asset_receivable' OR financial_statement_section = 'Revenue'
      GROUP BY source_company, posting_month)
