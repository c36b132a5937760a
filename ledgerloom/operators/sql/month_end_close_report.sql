-- Key figures and ledger checks per company and month.
WITH months AS (
  SELECT source_company, posting_month,
         coalesce(sum(credit - debit) FILTER (financial_statement_section = 'Revenue'), 0) AS revenue,
         coalesce(sum(debit - credit) FILTER (financial_statement_section = 'Expenses'), 0) AS expenses
  FROM fct_general_ledger GROUP BY ALL),
unbalanced AS (
  SELECT source_company, posting_month, move_id FROM fct_general_ledger
  GROUP BY ALL HAVING sum(debit) <> sum(credit))
SELECT m.source_company, m.posting_month, revenue, expenses, revenue - expenses AS net_income,
       coalesce((SELECT sum(debit - credit) FROM fct_general_ledger g WHERE g.source_company = m.source_company
                 AND g.posting_month <= m.posting_month AND account_type = 'asset_cash'), 0) AS cash,
       coalesce((SELECT sum(debit - credit) FROM fct_general_ledger g WHERE g.source_company = m.source_company
                 AND g.posting_month <= m.posting_month AND account_type = 'asset_receivable'), 0) AS receivables,
       coalesce((SELECT sum(credit - debit) FROM fct_general_ledger g WHERE g.source_company = m.source_company
                 AND g.posting_month <= m.posting_month AND account_type = 'liability_payable'), 0) AS payables,
       (SELECT count(*) FROM unbalanced u WHERE u.source_company = m.source_company AND u.posting_month = m.posting_month) AS unbalanced_entries,
       coalesce((SELECT sum(net_balance) FROM fct_trial_balance t WHERE t.source_company = m.source_company
                 AND t.posting_month = m.posting_month), 0) AS trial_balance_gap
FROM months m
