-- Staged journal entry headers: latest version, posted only.
SELECT md5(coalesce(source_company, '_dbt_utils_surrogate_key_null_') || '-' || coalesce(CAST(id AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS move_key,
       id AS move_id, source_company, name AS move_name, move_type, state AS move_state,
       date AS posting_date, invoice_date, invoice_date_due AS due_date, create_date AS created_at,
       write_date AS updated_at, ref AS reference, invoice_origin, payment_reference, journal_id,
       partner_id, commercial_partner_id, company_id, currency_id, invoice_user_id AS responsible_user_id,
       amount_untaxed, amount_tax, amount_total, amount_residual AS amount_due, amount_untaxed_signed,
       amount_tax_signed, amount_total_signed, amount_residual_signed AS amount_due_signed,
       payment_state, to_check AS needs_review
FROM (SELECT * FROM account_move
      QUALIFY row_number() OVER (PARTITION BY source_company, id ORDER BY write_date DESC) = 1)
WHERE state = 'posted'
