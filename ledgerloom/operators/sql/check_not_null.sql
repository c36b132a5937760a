-- NULL counts of the five declared not-null mart columns.
SELECT 'dim_account.account_key' AS checked, count(*) FILTER (WHERE account_key IS NULL) AS null_rows FROM dim_account
UNION ALL SELECT 'dim_account.account_code', count(*) FILTER (WHERE account_code IS NULL) FROM dim_account
UNION ALL SELECT 'fct_general_ledger.gl_line_key', count(*) FILTER (WHERE gl_line_key IS NULL) FROM fct_general_ledger
UNION ALL SELECT 'fct_general_ledger.source_company', count(*) FILTER (WHERE source_company IS NULL) FROM fct_general_ledger
UNION ALL SELECT 'fct_trial_balance.account_key', count(*) FILTER (WHERE account_key IS NULL) FROM fct_trial_balance
