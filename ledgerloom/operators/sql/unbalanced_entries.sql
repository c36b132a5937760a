-- Posted entries whose debits and credits differ.
SELECT source_company, move_id, move_name, CAST(sum(debit) AS DECIMAL(28, 2)) AS total_debit,
       CAST(sum(credit) AS DECIMAL(28, 2)) AS total_credit,
       CAST(sum(debit) - sum(credit) AS DECIMAL(29, 2)) AS difference, count(*) AS line_count
FROM fct_general_ledger
GROUP BY source_company, move_id, move_name
HAVING sum(debit) <> sum(credit)
