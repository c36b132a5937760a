-- Balances per company, currency and month, in both currencies, unconverted.
SELECT source_company, currency_id, posting_month, count(*) AS lines,
       CAST(sum(balance) AS DECIMAL(28, 2)) AS balance, CAST(sum(amount_currency) AS DECIMAL(28, 2)) AS amount_currency,
       count(*) FILTER (WHERE amount_currency IS NULL OR amount_currency <> balance) AS differing_lines
FROM fct_general_ledger
GROUP BY source_company, currency_id, posting_month
