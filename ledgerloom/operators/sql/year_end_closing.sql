-- Fiscal years closed into retained earnings, balance sheet accounts carried forward.
WITH posted AS (
  SELECT source_company, fiscal_year, account_id, debit - credit AS amount,
         coalesce(statement_type = 'Balance Sheet', false) AS carried
  FROM fct_general_ledger),
years AS (SELECT DISTINCT source_company, fiscal_year FROM posted),
closing AS (
  SELECT y.source_company, y.fiscal_year, 'balance sheet' AS row_type, p.account_id,
         coalesce(sum(p.amount) FILTER (p.fiscal_year < y.fiscal_year), 0) AS opening_balance,
         coalesce(sum(p.amount) FILTER (p.fiscal_year = y.fiscal_year), 0) AS movement, 0 AS closing_entry
  FROM years y JOIN posted p ON p.source_company = y.source_company AND p.fiscal_year <= y.fiscal_year
  WHERE p.carried GROUP BY ALL
  UNION ALL
  SELECT source_company, fiscal_year, 'income statement', account_id, 0, sum(amount), -sum(amount)
  FROM posted WHERE NOT carried GROUP BY ALL
  UNION ALL
  SELECT y.source_company, y.fiscal_year, 'retained earnings', NULL,
         coalesce(sum(p.amount) FILTER (p.fiscal_year < y.fiscal_year), 0), 0,
         coalesce(sum(p.amount) FILTER (p.fiscal_year = y.fiscal_year), 0)
  FROM years y LEFT JOIN posted p ON p.source_company = y.source_company AND NOT p.carried
  GROUP BY y.source_company, y.fiscal_year)
SELECT *, opening_balance + movement + closing_entry AS closing_balance FROM closing
