-- Ledger revenue less direct cost per company, product and month.
SELECT source_company, product_id, posting_month, revenue, cogs,
       CAST(revenue - cogs AS DECIMAL(30, 2)) AS margin,
       CASE WHEN revenue <> 0 THEN CAST((revenue - cogs) * 10000 AS DOUBLE) / CAST(revenue * 100 AS DOUBLE) END AS margin_pct
FROM (SELECT source_company, product_id, posting_month,
             CAST(coalesce(sum(credit - debit) FILTER (WHERE financial_statement_section = 'Revenue'), 0) AS DECIMAL(29, 2)) AS revenue,
             CAST(coalesce(sum(debit - credit) FILTER (WHERE account_type = 'expense_direct_cost'), 0) AS DECIMAL(29, 2)) AS cogs
      FROM fct_general_ledger
      WHERE product_id IS NOT NULL
        AND (financial_statement_section = 'Revenue' OR account_type = 'expense_direct_cost')
      GROUP BY source_company, product_id, posting_month)
