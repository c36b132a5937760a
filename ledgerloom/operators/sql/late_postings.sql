-- Lines entered more than 31 days after their posting date, per company and month.
SELECT source_company, CAST(date_trunc('month', posting_date) AS DATE) AS posting_month,
       count(*) AS late_lines, CAST(sum(debit) AS DECIMAL(28, 2)) AS late_debit,
       CAST(max(CAST(created_at AS DATE) - posting_date) AS INTEGER) AS max_delay_days
FROM stg_account_move_line
WHERE created_at > CAST(posting_date + INTERVAL 31 DAY AS TIMESTAMP)
GROUP BY source_company, CAST(date_trunc('month', posting_date) AS DATE)
