-- Value into and out of main stock per company, product and month, with running value.
SELECT source_company, product_id, movement_month, value_in, value_out, net_value,
       CAST(sum(net_value) OVER (PARTITION BY source_company, product_id ORDER BY movement_month) AS DECIMAL(38, 8)) AS cumulative_value
FROM (
  SELECT source_company, product_id, movement_month,
         CAST(coalesce(sum(movement_value) FILTER (WHERE destination_location_id = 12), 0) AS DECIMAL(38, 8)) AS value_in,
         CAST(coalesce(sum(movement_value) FILTER (WHERE source_location_id = 12), 0) AS DECIMAL(38, 8)) AS value_out,
         CAST(coalesce(sum(movement_value) FILTER (WHERE destination_location_id = 12), 0)
              - coalesce(sum(movement_value) FILTER (WHERE source_location_id = 12), 0) AS DECIMAL(38, 8)) AS net_value
  FROM fct_stock_movements
  WHERE movement_value IS NOT NULL
    AND ((destination_location_id = 12 AND source_location_id IS DISTINCT FROM 12)
         OR (source_location_id = 12 AND destination_location_id IS DISTINCT FROM 12))
  GROUP BY source_company, product_id, movement_month
)
