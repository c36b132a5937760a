-- Ten customers per company and year with the highest ledger revenue.
SELECT t.source_company, t.posting_year, CAST(t.rank AS INTEGER) AS rank, t.partner_id, p.name AS partner_name, t.revenue
FROM (SELECT source_company, posting_year, partner_id, CAST(sum(credit - debit) AS DECIMAL(29, 2)) AS revenue,
             row_number() OVER (PARTITION BY source_company, posting_year
                                ORDER BY sum(credit - debit) DESC, partner_id ASC) AS rank
      FROM fct_general_ledger
      WHERE financial_statement_section = 'Revenue' AND partner_id IS NOT NULL
      GROUP BY source_company, posting_year, partner_id) t
LEFT JOIN (SELECT source_company, id, name FROM res_partner
           QUALIFY row_number() OVER (PARTITION BY source_company, id ORDER BY write_date DESC) = 1) p
       ON p.source_company = t.source_company AND p.id = t.partner_id
WHERE t.rank <= 10
