-- Monthly cash flow per company; every account that is not cash belongs to one activity.
WITH months AS (SELECT DISTINCT source_company, posting_month FROM fct_general_ledger),
flows AS (
  SELECT m.source_company, m.posting_month,
         coalesce(sum(g.debit - g.credit) FILTER (g.account_type = 'asset_cash' AND g.posting_month < m.posting_month), 0) AS opening_cash,
         coalesce(sum(g.credit - g.debit) FILTER (g.posting_month = m.posting_month AND coalesce(g.account_type, '') NOT IN
           ('asset_cash', 'asset_fixed', 'asset_non_current', 'expense_depreciation', 'liability_non_current', 'equity', 'equity_unaffected')), 0) AS operating,
         coalesce(sum(g.credit - g.debit) FILTER (g.posting_month = m.posting_month
           AND g.account_type IN ('asset_fixed', 'asset_non_current', 'expense_depreciation')), 0) AS investing,
         coalesce(sum(g.credit - g.debit) FILTER (g.posting_month = m.posting_month
           AND g.account_type IN ('liability_non_current', 'equity', 'equity_unaffected')), 0) AS financing,
         coalesce(sum(g.debit - g.credit) FILTER (g.account_type = 'asset_cash'), 0) AS closing_cash
  FROM months m JOIN fct_general_ledger g ON g.source_company = m.source_company AND g.posting_month <= m.posting_month
  GROUP BY m.source_company, m.posting_month)
SELECT source_company, posting_month, opening_cash, operating, investing, financing,
       closing_cash - opening_cash - operating - investing - financing AS unexplained, closing_cash
FROM flows
