-- Monthly trial balance with year-to-date balance, without the build timestamp.
SELECT source_company, fiscal_year, posting_month, account_key, account_id, account_code, account_name,
       account_type, financial_statement_section, statement_type, normal_balance, total_debit,
       total_credit, net_balance, account_balance, transaction_count, journal_entry_count,
       total_amount_currency,
       CAST(sum(account_balance) OVER (PARTITION BY source_company, account_key, fiscal_year
                                       ORDER BY posting_month) AS DECIMAL(38, 2)) AS ytd_balance
FROM (
  SELECT source_company, make_date(posting_year, 1, 1) AS fiscal_year, posting_month, account_key,
         account_id, account_code, account_name, account_type, financial_statement_section,
         statement_type, normal_balance,
         CAST(sum(debit) AS DECIMAL(28, 2)) AS total_debit,
         CAST(sum(credit) AS DECIMAL(28, 2)) AS total_credit,
         CAST(sum(balance) AS DECIMAL(28, 2)) AS net_balance,
         CAST(CASE WHEN normal_balance = 'Debit' THEN sum(debit) - sum(credit)
                   ELSE sum(credit) - sum(debit) END AS DECIMAL(29, 2)) AS account_balance,
         count(*) AS transaction_count,
         count(DISTINCT move_id) AS journal_entry_count,
         CAST(sum(amount_currency) AS DECIMAL(28, 2)) AS total_amount_currency
  FROM fct_general_ledger
  GROUP BY source_company, make_date(posting_year, 1, 1), posting_month, account_key, account_id,
           account_code, account_name, account_type, financial_statement_section, statement_type,
           normal_balance
)
