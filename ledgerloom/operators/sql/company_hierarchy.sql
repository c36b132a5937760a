-- Ultimate parent company and depth of each legal entity (no cycles assumed here).
WITH RECURSIVE c AS (SELECT * FROM res_company
                     QUALIFY row_number() OVER (PARTITION BY source_company, id ORDER BY write_date DESC) = 1),
walk(source_company, company_id, cur, depth) AS (
  SELECT source_company, id, id, 0 FROM c
  UNION ALL
  SELECT w.source_company, w.company_id, p.id, w.depth + 1
  FROM walk w JOIN c cur ON cur.source_company = w.source_company AND cur.id = w.cur
  JOIN c p ON p.source_company = w.source_company AND p.id = cur.parent_id
)
SELECT source_company, company_id, arg_max(cur, depth) AS root_company_id, CAST(max(depth) AS INTEGER) AS depth
FROM walk GROUP BY source_company, company_id
