-- Staged order headers: latest version, state not NULL and not cancel.
SELECT md5(coalesce(source_company, '_dbt_utils_surrogate_key_null_') || '-' || coalesce(CAST(id AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS sale_order_key,
       id AS sale_order_id, source_company, name AS order_number, state AS order_state, invoice_status,
       date_order AS order_date, validity_date, commitment_date, create_date AS created_at,
       write_date AS updated_at, partner_id AS customer_id, partner_invoice_id, partner_shipping_id,
       user_id AS salesperson_id, team_id AS sales_team_id, company_id, warehouse_id, pricelist_id,
       currency_rate, amount_untaxed, amount_tax, amount_total, origin,
       client_order_ref AS customer_reference, analytic_account_id
FROM (SELECT * FROM sale_order
      QUALIFY row_number() OVER (PARTITION BY source_company, id ORDER BY write_date DESC) = 1)
WHERE state <> 'cancel'
