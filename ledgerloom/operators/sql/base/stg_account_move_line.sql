-- Staged journal lines: latest version, own parent_state posted.
SELECT md5(coalesce(source_company, '_dbt_utils_surrogate_key_null_') || '-' || coalesce(CAST(id AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS gl_line_key,
       id AS gl_line_id, source_company, move_id, move_name, account_id, account_internal_type,
       date AS posting_date, date_maturity, create_date AS created_at, name AS line_description,
       ref AS reference, debit, credit, balance, amount_currency, currency_id, quantity, price_unit,
       discount, price_subtotal, price_total, tax_line_id, tax_base_amount, partner_id, product_id,
       product_uom_id, journal_id, company_id, analytic_account_id, reconciled AS is_reconciled,
       full_reconcile_id, amount_residual, amount_residual_currency, matching_number, stock_move_id,
       purchase_line_id, parent_state AS move_state, display_type, blocked AS is_blocked
FROM (SELECT * FROM account_move_line
      QUALIFY row_number() OVER (PARTITION BY source_company, id ORDER BY write_date DESC) = 1)
WHERE parent_state = 'posted'
