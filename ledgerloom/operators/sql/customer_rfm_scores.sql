-- Recency, frequency and monetary scores per customer as of 2025-01-01.
WITH c AS (
  SELECT source_company, customer_id,
         CAST(DATE '2025-01-01' - CAST(max(order_date) AS DATE) AS INTEGER) AS recency_days,
         count(*) AS frequency, CAST(sum(amount_total) AS DECIMAL(28, 2)) AS monetary
  FROM stg_sale_order
  WHERE order_state IN ('sale', 'done') AND order_date < TIMESTAMP '2025-01-01 00:00:00'
  GROUP BY source_company, customer_id)
SELECT source_company, customer_id, recency_days, frequency, monetary,
       CAST(5 - floor(5 * (row_number() OVER (PARTITION BY source_company ORDER BY recency_days, customer_id) - 1)
                      / count(*) OVER (PARTITION BY source_company)) AS INTEGER) AS r_score,
       CAST(5 - floor(5 * (row_number() OVER (PARTITION BY source_company ORDER BY frequency DESC, customer_id) - 1)
                      / count(*) OVER (PARTITION BY source_company)) AS INTEGER) AS f_score,
       CAST(5 - floor(5 * (row_number() OVER (PARTITION BY source_company ORDER BY monetary DESC, customer_id) - 1)
                      / count(*) OVER (PARTITION BY source_company)) AS INTEGER) AS m_score
FROM c
