-- Values outside the accepted lists, with their row counts.
SELECT 'dim_account.financial_statement_section' AS checked, financial_statement_section AS value,
       count(*) AS occurrences
FROM dim_account
WHERE financial_statement_section NOT IN ('Assets', 'Liabilities', 'Equity', 'Revenue', 'Expenses', 'Other')
GROUP BY financial_statement_section
UNION ALL
SELECT 'dim_account.statement_type', statement_type, count(*) FROM dim_account
WHERE statement_type NOT IN ('Balance Sheet', 'Income Statement') GROUP BY statement_type
UNION ALL
SELECT 'fct_general_ledger.source_company', source_company, count(*) FROM fct_general_ledger
WHERE source_company NOT IN ('kestrel', 'lumen', 'quarry', 'tundra') GROUP BY source_company
