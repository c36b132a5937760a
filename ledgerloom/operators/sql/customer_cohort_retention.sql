-- Customers of each first-order-month cohort ordering again N months later.
WITH ords AS (SELECT DISTINCT source_company, customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month
              FROM stg_sale_order WHERE order_state IN ('sale', 'done')),
     firsts AS (SELECT source_company, customer_id, min(month) AS cohort_month FROM ords GROUP BY 1, 2)
SELECT f.source_company, f.cohort_month,
       CAST(date_diff('month', f.cohort_month, o.month) AS INTEGER) AS months_since,
       count(DISTINCT o.customer_id) AS customers,
       (SELECT count(*) FROM firsts g WHERE g.source_company = f.source_company AND g.cohort_month = f.cohort_month) AS cohort_size
FROM firsts f JOIN ords o ON o.source_company = f.source_company AND o.customer_id = f.customer_id
GROUP BY f.source_company, f.cohort_month, date_diff('month', f.cohort_month, o.month)
