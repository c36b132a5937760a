-- Monthly revenue, expenses, net income and year-to-date net income.
SELECT source_company, posting_month, revenue, expenses, net_income,
       CAST(sum(net_income) OVER (PARTITION BY source_company, year(posting_month) ORDER BY posting_month)
            AS DECIMAL(38, 2)) AS ytd_net_income
FROM (
  SELECT source_company, posting_month,
         CAST(coalesce(sum(credit - debit) FILTER (WHERE financial_statement_section = 'Revenue'), 0) AS DECIMAL(29, 2)) AS revenue,
         CAST(coalesce(sum(debit - credit) FILTER (WHERE financial_statement_section = 'Expenses'), 0) AS DECIMAL(29, 2)) AS expenses,
         CAST(coalesce(sum(credit - debit) FILTER (WHERE financial_statement_section = 'Revenue'), 0)
              - coalesce(sum(debit - credit) FILTER (WHERE financial_statement_section = 'Expenses'), 0) AS DECIMAL(30, 2)) AS net_income
  FROM fct_general_ledger
  WHERE statement_type = 'Income Statement' AND financial_statement_section IN ('Revenue', 'Expenses')
  GROUP BY source_company, posting_month
)
