-- Balances per account code and month with the group's own companies taken out.
WITH marked AS (
  SELECT trim(g.account_code) AS account_code, g.posting_month, g.balance,
         EXISTS (SELECT 1 FROM res_company c
                 WHERE c.source_company = g.source_company AND c.partner_id = g.partner_id) AS inside
  FROM fct_general_ledger g)
SELECT account_code, posting_month, sum(balance) AS gross_balance,
       coalesce(sum(balance) FILTER (inside), 0) AS intercompany_balance,
       coalesce(sum(balance) FILTER (NOT inside), 0) AS group_balance,
       count(*) FILTER (inside) AS intercompany_lines
FROM marked GROUP BY account_code, posting_month
