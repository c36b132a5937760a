-- Matching-number groups and whether they net to zero.
SELECT source_company, matching_number, count(*) AS lines, count(DISTINCT move_id) AS entries,
       CAST(sum(balance) AS DECIMAL(28, 2)) AS net, sum(balance) = 0 AS balanced,
       count(DISTINCT partner_id) AS partners
FROM fct_general_ledger
WHERE matching_number IS NOT NULL
GROUP BY source_company, matching_number
