-- Company months whose outgoing stock value and COGS differ by more than 10000.
SELECT source_company, period, stock_outgoing, gl_cogs, variance
FROM (
  SELECT coalesce(s.source_company, c.source_company) AS source_company,
         coalesce(s.period, c.period) AS period,
         CAST(coalesce(s.outgoing, 0) AS DECIMAL(38, 8)) AS stock_outgoing,
         CAST(coalesce(c.cogs, 0) AS DECIMAL(29, 2)) AS gl_cogs,
         CAST(abs(coalesce(s.outgoing, 0) - coalesce(c.cogs, 0)) AS DECIMAL(38, 8)) AS variance
  FROM (SELECT source_company, movement_month AS period,
               sum(CASE WHEN movement_type = 'Outgoing' THEN movement_value ELSE 0 END) AS outgoing
        FROM fct_stock_movements GROUP BY source_company, movement_month) s
  FULL OUTER JOIN (SELECT source_company, posting_month AS period, sum(debit - credit) AS cogs
                   FROM fct_general_ledger
                   WHERE account_type IN ('expense_direct_cost', 'expense') AND account_code LIKE '5%'
                   GROUP BY source_company, posting_month) c
    ON c.source_company = s.source_company AND c.period = s.period
)
WHERE variance > 10000
ORDER BY source_company NULLS LAST, period NULLS LAST
