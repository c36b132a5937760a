-- Share of completed customer deliveries finished after their deadline.
SELECT source_company, CAST(date_trunc('month', scheduled_date) AS DATE) AS month, count(*) AS deliveries,
       count(*) FILTER (WHERE scheduled_date > date_deadline) AS late,
       CAST(count(*) FILTER (WHERE scheduled_date > date_deadline) * 100 AS DOUBLE) / CAST(count(*) AS DOUBLE) AS late_pct
FROM stg_stock_move
WHERE move_state = 'done' AND source_location_id = 12 AND destination_location_id = 9 AND date_deadline IS NOT NULL
GROUP BY source_company, CAST(date_trunc('month', scheduled_date) AS DATE)
