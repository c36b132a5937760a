-- Cumulative balance-sheet positions per company, section and month.
WITH bs AS (SELECT * FROM fct_general_ledger WHERE statement_type = 'Balance Sheet'),
     months AS (
       SELECT s.source_company, s.financial_statement_section, CAST(m.month AS DATE) AS month
       FROM (SELECT source_company, financial_statement_section, min(posting_month) AS first_month
             FROM bs GROUP BY source_company, financial_statement_section) s
       JOIN (SELECT source_company, max(posting_month) AS last_month FROM bs GROUP BY source_company) l
         ON l.source_company = s.source_company,
       LATERAL (SELECT unnest(generate_series(CAST(s.first_month AS TIMESTAMP), CAST(l.last_month AS TIMESTAMP),
                                              INTERVAL 1 MONTH)) AS month) m
     ),
     net AS (SELECT source_company, financial_statement_section, posting_month, sum(debit - credit) AS amount
             FROM bs GROUP BY source_company, financial_statement_section, posting_month)
SELECT m.source_company, m.month, m.financial_statement_section,
       CAST(sum(coalesce(n.amount, 0)) OVER (PARTITION BY m.source_company, m.financial_statement_section
                                             ORDER BY m.month) AS DECIMAL(38, 2)) AS closing_balance
FROM months m
LEFT JOIN net n ON n.source_company = m.source_company
               AND n.financial_statement_section = m.financial_statement_section
               AND n.posting_month = m.month
