-- Control totals of each company's fiscal year.
SELECT source_company, fiscal_year, count(DISTINCT move_id) AS entries, count(*) AS lines,
       sum(debit) AS total_debit, sum(credit) AS total_credit,
       count(DISTINCT account_id) AS accounts, count(DISTINCT partner_id) AS partners,
       count(DISTINCT account_id) FILTER ((source_company, account_id) NOT IN (SELECT (source_company, id) FROM account_account)) AS missing_accounts,
       count(DISTINCT partner_id) FILTER ((source_company, partner_id) NOT IN (SELECT (source_company, id) FROM res_partner)) AS missing_partners
FROM fct_general_ledger
GROUP BY source_company, fiscal_year
