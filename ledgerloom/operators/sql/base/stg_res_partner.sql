-- Staged partners: latest version, active = true.
SELECT md5(coalesce(source_company, '_dbt_utils_surrogate_key_null_') || '-' || coalesce(CAST(id AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS partner_key,
       id AS partner_id, source_company, name AS partner_name, display_name, email, phone, mobile,
       website, street, street2, city, zip AS postal_code, country_id, state_id, vat AS tax_id,
       company_id, parent_id AS parent_partner_id, commercial_partner_id, customer_rank,
       supplier_rank, is_company, active AS is_active, create_date AS created_at,
       write_date AS updated_at
FROM (SELECT * FROM res_partner
      QUALIFY row_number() OVER (PARTITION BY source_company, id ORDER BY write_date DESC) = 1)
WHERE active
