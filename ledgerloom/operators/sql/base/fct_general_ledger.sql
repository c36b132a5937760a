-- General ledger fact, without the build timestamp.
SELECT l.gl_line_key, l.gl_line_id,
       md5(coalesce(l.source_company, '_dbt_utils_surrogate_key_null_') || '-' || coalesce(CAST(l.move_id AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS move_key,
       md5(coalesce(l.source_company, '_dbt_utils_surrogate_key_null_') || '-' || coalesce(CAST(l.account_id AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS account_key,
       md5(coalesce(l.source_company, '_dbt_utils_surrogate_key_null_') || '-' || coalesce(CAST(l.partner_id AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS partner_key,
       md5(coalesce(l.source_company, '_dbt_utils_surrogate_key_null_') || '-' || coalesce(CAST(l.product_id AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS product_key,
       l.source_company, l.company_id, l.account_id, a.account_code, a.account_name, a.account_type,
       a.financial_statement_section, a.statement_type, a.normal_balance, l.move_id, h.move_name,
       h.move_type, h.reference, h.invoice_origin, l.partner_id, l.product_id, l.journal_id,
       l.analytic_account_id, l.debit, l.credit, l.balance, l.amount_currency, l.currency_id, l.quantity,
       l.price_unit, l.discount, l.price_subtotal, l.price_total, l.tax_line_id, l.tax_base_amount,
       l.posting_date, h.invoice_date, h.due_date,
       CAST(date_trunc('month', l.posting_date) AS DATE) AS posting_month,
       CAST(date_trunc('quarter', l.posting_date) AS DATE) AS posting_quarter,
       CAST(year(l.posting_date) AS INTEGER) AS posting_year,
       CAST(year(l.posting_date) AS INTEGER) AS fiscal_year,
       l.is_reconciled, l.full_reconcile_id, l.amount_residual, l.matching_number, l.stock_move_id,
       l.purchase_line_id, l.line_description, l.display_type, l.is_blocked, l.created_at
FROM stg_account_move_line l
JOIN stg_account_move h ON h.source_company = l.source_company AND h.move_id = l.move_id
LEFT JOIN dim_account a ON a.source_company = l.source_company AND a.account_id = l.account_id
