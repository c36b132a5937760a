-- Confirmed order value per company and month beside ledger revenue.
SELECT coalesce(o.source_company, r.source_company) AS source_company, coalesce(o.month, r.month) AS month,
       CAST(coalesce(o.orders, 0) AS BIGINT) AS orders, CAST(coalesce(o.value, 0) AS DECIMAL(28, 2)) AS order_value,
       CAST(coalesce(r.revenue, 0) AS DECIMAL(29, 2)) AS gl_revenue
FROM (SELECT source_company, CAST(date_trunc('month', order_date) AS DATE) AS month, count(*) AS orders,
             sum(amount_total) AS value
      FROM stg_sale_order WHERE order_state IN ('sale', 'done') GROUP BY 1, 2) o
FULL OUTER JOIN (SELECT source_company, posting_month AS month, sum(credit - debit) AS revenue
                 FROM fct_general_ledger WHERE financial_statement_section = 'Revenue' GROUP BY 1, 2) r
  ON r.source_company = o.source_company AND r.month = o.month
