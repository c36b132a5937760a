-- Customer dimension, without the build timestamp.
SELECT c.partner_key AS customer_key, c.partner_id, c.source_company, c.partner_name, c.display_name,
       c.email, c.phone, c.mobile, c.website, c.street, c.street2, c.city, c.postal_code, c.country_id,
       c.state_id, c.tax_id, c.is_company, c.customer_rank, c.supplier_rank,
       CAST(coalesce(m.n_orders, 0) AS BIGINT) AS total_orders,
       CAST(coalesce(m.revenue, 0) AS DECIMAL(28, 2)) AS total_sales_revenue,
       m.first_order AS first_order_date, m.last_order AS last_order_date,
       CAST(coalesce(CAST(m.avg_micros AS DECIMAL(22, 0)) * CAST(0.000001 AS DECIMAL(7, 6)), 0) AS DECIMAL(22, 6)) AS avg_order_value,
       CAST(coalesce(g.gl_revenue, 0) AS DECIMAL(29, 2)) AS total_gl_revenue,
       CASE WHEN coalesce(m.revenue, 0) >= 100000 THEN 'Enterprise'
            WHEN coalesce(m.revenue, 0) >= 50000 THEN 'Mid-Market'
            WHEN coalesce(m.revenue, 0) >= 10000 THEN 'SMB'
            WHEN coalesce(m.revenue, 0) > 0 THEN 'Small'
            ELSE 'Prospect' END AS customer_segment,
       c.is_active, c.created_at, c.updated_at
FROM stg_res_partner c
LEFT JOIN (SELECT customer_key, count(*) AS n_orders, sum(amount_total) AS revenue,
                  min(order_date) AS first_order, max(order_date) AS last_order,
                  -- mean in millionths, rounded half away from zero with integer arithmetic
                  sign(sum(CAST(amount_total * 100 AS HUGEINT)))
                    * ((2 * abs(sum(CAST(amount_total * 100 AS HUGEINT))) * 10000 + count(amount_total))
                       // (2 * count(amount_total))) AS avg_micros
           FROM fct_sales_orders WHERE order_state IN ('sale', 'done') GROUP BY customer_key) m
       ON m.customer_key = c.partner_key
LEFT JOIN (SELECT partner_key, sum(credit - debit) AS gl_revenue FROM fct_general_ledger
           WHERE financial_statement_section = 'Revenue' AND partner_id IS NOT NULL
           GROUP BY partner_key) g
       ON g.partner_key = c.partner_key
WHERE c.customer_rank > 0
