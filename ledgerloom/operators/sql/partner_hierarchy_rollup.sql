-- Partners rolled up to their top-level parent with ledger revenue (no cycles assumed here).
WITH RECURSIVE p AS (SELECT * FROM res_partner
                     QUALIFY row_number() OVER (PARTITION BY source_company, id ORDER BY write_date DESC) = 1),
walk(source_company, partner_id, cur, depth) AS (
  SELECT source_company, id, id, 0 FROM p
  UNION ALL
  SELECT w.source_company, w.partner_id, q.id, w.depth + 1
  FROM walk w JOIN p cur ON cur.source_company = w.source_company AND cur.id = w.cur
  JOIN p q ON q.source_company = w.source_company AND q.id = cur.parent_id
),
roots AS (SELECT source_company, partner_id, arg_max(cur, depth) AS root_id, max(depth) AS depth
          FROM walk GROUP BY source_company, partner_id),
rev AS (SELECT source_company, partner_id, sum(credit - debit) AS revenue FROM fct_general_ledger
        WHERE financial_statement_section = 'Revenue' GROUP BY source_company, partner_id)
SELECT r.source_company, r.root_id, count(*) AS members, CAST(max(r.depth) AS INTEGER) AS depth,
       CAST(coalesce(sum(v.revenue), 0) AS DECIMAL(38, 2)) AS revenue
FROM roots r LEFT JOIN rev v ON v.source_company = r.source_company AND v.partner_id = r.partner_id
GROUP BY r.source_company, r.root_id
