-- Account keys and ledger line keys that occur more than once.
SELECT 'dim_account.account_key' AS checked, account_key AS value, count(*) AS occurrences
FROM dim_account WHERE account_key IS NOT NULL GROUP BY account_key HAVING count(*) > 1
UNION ALL
SELECT 'fct_general_ledger.gl_line_key', gl_line_key, count(*)
FROM fct_general_ledger WHERE gl_line_key IS NOT NULL GROUP BY gl_line_key HAVING count(*) > 1
