-- Staged chart of accounts: latest version per (source_company, id), deprecated = false or NULL.
SELECT md5(coalesce(source_company, '_dbt_utils_surrogate_key_null_') || '-' || coalesce(CAST(id AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS account_key,
       id AS account_id, source_company, code AS account_code, name AS account_name, account_type,
       internal_type, internal_group, group_id AS account_group_id, root_id AS root_account_id,
       reconcile AS is_reconcilable, deprecated AS is_deprecated, currency_id, company_id,
       create_date AS created_at, write_date AS updated_at
FROM (SELECT * FROM account_account
      QUALIFY row_number() OVER (PARTITION BY source_company, id ORDER BY write_date DESC) = 1)
WHERE deprecated IS NULL OR deprecated = false
