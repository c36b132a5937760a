-- Monthly balances rolled up by account-code prefixes of 2, 4 and 6 characters.
SELECT source_company, posting_month, CAST(lv.level AS INTEGER) AS level, substr(account_code, 1, lv.n) AS prefix,
       CAST(sum(balance) AS DECIMAL(28, 2)) AS net_balance, count(*) AS lines
FROM fct_general_ledger
JOIN (VALUES (1, 2), (2, 4), (3, 6)) lv(level, n) ON length(account_code) >= lv.n
WHERE account_code IS NOT NULL
GROUP BY source_company, posting_month, lv.level, substr(account_code, 1, lv.n)
