-- Monthly output and input tax from posted tax lines.
SELECT source_company, posting_month,
       CAST(coalesce(sum(credit - debit) FILTER (WHERE account_type LIKE 'liability%'), 0) AS DECIMAL(29, 2)) AS output_tax,
       CAST(coalesce(sum(debit - credit) FILTER (WHERE account_type LIKE 'asset%'), 0) AS DECIMAL(29, 2)) AS input_tax,
       CAST(coalesce(sum(credit - debit) FILTER (WHERE account_type LIKE 'liability%'), 0)
            - coalesce(sum(debit - credit) FILTER (WHERE account_type LIKE 'asset%'), 0) AS DECIMAL(30, 2)) AS net_payable
FROM fct_general_ledger
WHERE display_type = 'tax'
GROUP BY source_company, posting_month
