-- Activity per company, journal and month.
SELECT source_company, journal_id, posting_month, count(DISTINCT move_id) AS entries, count(*) AS lines,
       CAST(sum(debit) AS DECIMAL(28, 2)) AS total_debit, CAST(sum(credit) AS DECIMAL(28, 2)) AS total_credit,
       string_agg(DISTINCT move_type, ',' ORDER BY move_type) AS move_types
FROM fct_general_ledger
GROUP BY source_company, journal_id, posting_month
