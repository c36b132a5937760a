-- Partner records grouped by shared normalized tax id or e-mail, across companies.
WITH RECURSIVE p AS (SELECT * FROM res_partner
                     QUALIFY row_number() OVER (PARTITION BY source_company, id ORDER BY write_date DESC) = 1),
vals AS (SELECT source_company, id, 'vat:' || upper(regexp_replace(vat, '\s+', '', 'g')) AS v FROM p
         WHERE vat IS NOT NULL AND regexp_replace(vat, '\s+', '', 'g') <> ''
         UNION
         SELECT source_company, id, 'email:' || lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) FROM p
         WHERE email IS NOT NULL AND regexp_replace(email, '^\s+|\s+$', '', 'g') <> ''),
edges AS (SELECT DISTINCT a.source_company AS ac, a.id AS ai, b.source_company AS bc, b.id AS bi
          FROM vals a JOIN vals b ON a.v = b.v),
reach(ac, ai, bc, bi) AS (
  SELECT source_company, id, source_company, id FROM p
  UNION
  SELECT r.ac, r.ai, e.bc, e.bi FROM reach r JOIN edges e ON e.ac = r.bc AND e.ai = r.bi
),
grp AS (SELECT ac, ai, min({'co': bc, 'id': bi}) AS m FROM reach GROUP BY ac, ai)
SELECT ac AS source_company, ai AS partner_id, m.co || ':' || CAST(m.id AS VARCHAR) AS group_id,
       count(*) OVER (PARTITION BY m) AS group_size
FROM grp
