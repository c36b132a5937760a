-- Chart of accounts dimension, without the build timestamp.
SELECT account_key, account_id, source_company, account_code, account_name, account_type,
       internal_type, internal_group,
       CASE WHEN account_type IN ('asset_receivable', 'asset_cash', 'asset_current', 'asset_non_current',
                                  'asset_prepayments', 'asset_fixed') THEN 'Assets'
            WHEN account_type IN ('liability_payable', 'liability_credit_card', 'liability_current',
                                  'liability_non_current') THEN 'Liabilities'
            WHEN account_type IN ('equity', 'equity_unaffected') THEN 'Equity'
            WHEN account_type IN ('income', 'income_other') THEN 'Revenue'
            WHEN account_type IN ('expense', 'expense_depreciation', 'expense_direct_cost') THEN 'Expenses'
            ELSE 'Other' END AS financial_statement_section,
       CASE WHEN account_type IN ('asset_receivable', 'asset_cash', 'asset_current', 'asset_non_current',
                                  'asset_prepayments', 'asset_fixed', 'liability_payable',
                                  'liability_credit_card', 'liability_current', 'liability_non_current',
                                  'equity', 'equity_unaffected') THEN 'Balance Sheet'
            ELSE 'Income Statement' END AS statement_type,
       CASE WHEN account_type LIKE 'asset%' OR account_type LIKE 'expense%' THEN 'Debit'
            ELSE 'Credit' END AS normal_balance,
       is_reconcilable, is_deprecated, account_group_id, root_account_id,
       CAST(CASE WHEN length(account_code) <= 2 THEN 1 WHEN length(account_code) <= 4 THEN 2
                 WHEN length(account_code) <= 6 THEN 3 ELSE 4 END AS INTEGER) AS account_level,
       company_id, created_at, updated_at
FROM stg_account_account
