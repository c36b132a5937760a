-- Staged product variants: latest version, active = true.
SELECT md5(coalesce(source_company, '_dbt_utils_surrogate_key_null_') || '-' || coalesce(CAST(id AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS product_key,
       id AS product_id, source_company, product_tmpl_id AS product_template_id, default_code AS sku,
       barcode, active AS is_active, create_date AS created_at, write_date AS updated_at
FROM (SELECT * FROM product_product
      QUALIFY row_number() OVER (PARTITION BY source_company, id ORDER BY write_date DESC) = 1)
WHERE active
