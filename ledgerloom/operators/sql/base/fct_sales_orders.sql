-- Sales order fact, without the build timestamp.
SELECT o.sale_order_key, o.sale_order_id, o.source_company, o.order_number,
       md5(coalesce(o.source_company, '_dbt_utils_surrogate_key_null_') || '-' || coalesce(CAST(o.customer_id AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS customer_key,
       o.customer_id, p.partner_name AS customer_name, p.email AS customer_email, p.city AS customer_city,
       p.is_company AS is_business_customer, o.order_state, o.invoice_status, o.order_date,
       CAST(date_trunc('month', o.order_date) AS DATE) AS order_month,
       CAST(date_trunc('quarter', o.order_date) AS DATE) AS order_quarter,
       CAST(year(o.order_date) AS INTEGER) AS order_year,
       o.validity_date, o.commitment_date, o.amount_untaxed, o.amount_tax, o.amount_total,
       o.salesperson_id, o.sales_team_id, i.move_id AS invoice_id, i.move_name AS invoice_number,
       i.invoice_date, i.amount_total AS invoiced_amount, i.payment_state,
       i.amount_due AS invoice_amount_due,
       CAST(coalesce(i.amount_total, 0) AS DECIMAL(18, 2)) AS gl_invoiced_amount,
       CAST(o.amount_total - coalesce(i.amount_total, 0) AS DECIMAL(19, 2)) AS invoice_variance,
       o.created_at, o.updated_at
FROM stg_sale_order o
LEFT JOIN stg_res_partner p ON p.source_company = o.source_company AND p.partner_id = o.customer_id
LEFT JOIN (SELECT * FROM stg_account_move WHERE move_type = 'out_invoice') i
       ON i.source_company = o.source_company AND i.invoice_origin = o.order_number
