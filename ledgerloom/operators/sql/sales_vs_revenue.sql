-- Companies whose confirmed order totals and ledger revenue differ by more than 5 percent.
SELECT source_company, sales_total, gl_revenue, variance,
       CASE WHEN sales_total = 0 THEN 0.0
            ELSE CAST(variance * 10000 AS DOUBLE) / CAST(sales_total * 100 AS DOUBLE) END AS variance_pct
FROM (
  SELECT coalesce(s.source_company, r.source_company) AS source_company,
         CAST(coalesce(s.total, 0) AS DECIMAL(28, 2)) AS sales_total,
         CAST(coalesce(r.total, 0) AS DECIMAL(29, 2)) AS gl_revenue,
         CAST(abs(coalesce(s.total, 0) - coalesce(r.total, 0)) AS DECIMAL(30, 2)) AS variance
  FROM (SELECT source_company, sum(amount_total) AS total FROM fct_sales_orders
        WHERE order_state IN ('sale', 'done') GROUP BY source_company) s
  FULL OUTER JOIN (SELECT source_company, sum(credit - debit) AS total FROM fct_general_ledger
                   WHERE financial_statement_section = 'Revenue' GROUP BY source_company) r
    ON r.source_company = s.source_company
)
WHERE CASE WHEN sales_total = 0 THEN 0.0
           ELSE CAST(variance * 10000 AS DOUBLE) / CAST(sales_total * 100 AS DOUBLE) END > 5
