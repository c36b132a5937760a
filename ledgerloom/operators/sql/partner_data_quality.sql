-- Partner master-data quality per company.
WITH p AS (SELECT * FROM res_partner
           QUALIFY row_number() OVER (PARTITION BY source_company, id ORDER BY write_date DESC) = 1),
tax AS (SELECT source_company, upper(regexp_replace(vat, '\s+', '', 'g')) AS t FROM p
        WHERE vat IS NOT NULL AND regexp_replace(vat, '\s+', '', 'g') <> ''),
shared AS (SELECT source_company, sum(n) AS shared_tax_id
           FROM (SELECT source_company, t, count(*) AS n FROM tax GROUP BY ALL HAVING count(*) > 1)
           GROUP BY source_company)
SELECT p.source_company, count(*) AS partners,
       count(*) FILTER (WHERE email IS NULL OR trim(email) = '') AS no_email,
       count(*) FILTER (WHERE email IS NOT NULL AND email <> lower(trim(email))) AS untidy_email,
       count(*) FILTER (WHERE name IS NOT NULL AND (name <> trim(name) OR name LIKE '%  %')) AS untidy_name,
       CAST(coalesce(any_value(s.shared_tax_id), 0) AS BIGINT) AS shared_tax_id,
       count(*) FILTER (WHERE active IS NOT TRUE) AS inactive
FROM p LEFT JOIN shared s ON s.source_company = p.source_company
GROUP BY p.source_company
