-- Staged legal entities: latest version, no filter.
SELECT md5(coalesce(source_company, '_dbt_utils_surrogate_key_null_') || '-' || coalesce(CAST(id AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS company_key,
       id AS company_id, source_company, name AS company_name, partner_id, currency_id,
       parent_id AS parent_company_id, create_date AS created_at, write_date AS updated_at
FROM (SELECT * FROM res_company
      QUALIFY row_number() OVER (PARTITION BY source_company, id ORDER BY write_date DESC) = 1)
