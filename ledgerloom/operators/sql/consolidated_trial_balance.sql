-- Group trial balance per trimmed account code and month.
SELECT trim(account_code) AS account_code, posting_month, count(DISTINCT source_company) AS companies,
       CAST(sum(debit) AS DECIMAL(28, 2)) AS total_debit, CAST(sum(credit) AS DECIMAL(28, 2)) AS total_credit,
       CAST(sum(balance) AS DECIMAL(28, 2)) AS net_balance, count(*) AS lines
FROM fct_general_ledger
GROUP BY trim(account_code), posting_month
