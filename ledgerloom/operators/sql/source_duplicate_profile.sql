-- Rows, distinct keys, exact repeats and superseded versions per extract and company.
SELECT table_name, source_company, CAST(rows AS BIGINT) AS rows, CAST(distinct_keys AS BIGINT) AS distinct_keys,
       CAST(exact_repeats AS BIGINT) AS exact_repeats, CAST(superseded_versions AS BIGINT) AS superseded_versions
FROM (
SELECT 'res_company' AS table_name, source_company, sum(n) AS rows, count(DISTINCT id) + max(CASE WHEN id IS NULL THEN 1 ELSE 0 END) AS distinct_keys,
       sum(n) - count(*) AS exact_repeats, count(*) - count(DISTINCT id) - max(CASE WHEN id IS NULL THEN 1 ELSE 0 END) AS superseded_versions
FROM (SELECT *, count(*) AS n FROM res_company GROUP BY ALL) GROUP BY source_company
UNION ALL
SELECT 'account_account' AS table_name, source_company, sum(n) AS rows, count(DISTINCT id) + max(CASE WHEN id IS NULL THEN 1 ELSE 0 END) AS distinct_keys,
       sum(n) - count(*) AS exact_repeats, count(*) - count(DISTINCT id) - max(CASE WHEN id IS NULL THEN 1 ELSE 0 END) AS superseded_versions
FROM (SELECT *, count(*) AS n FROM account_account GROUP BY ALL) GROUP BY source_company
UNION ALL
SELECT 'res_partner' AS table_name, source_company, sum(n) AS rows, count(DISTINCT id) + max(CASE WHEN id IS NULL THEN 1 ELSE 0 END) AS distinct_keys,
       sum(n) - count(*) AS exact_repeats, count(*) - count(DISTINCT id) - max(CASE WHEN id IS NULL THEN 1 ELSE 0 END) AS superseded_versions
FROM (SELECT *, count(*) AS n FROM res_partner GROUP BY ALL) GROUP BY source_company
UNION ALL
SELECT 'product_product' AS table_name, source_company, sum(n) AS rows, count(DISTINCT id) + max(CASE WHEN id IS NULL THEN 1 ELSE 0 END) AS distinct_keys,
       sum(n) - count(*) AS exact_repeats, count(*) - count(DISTINCT id) - max(CASE WHEN id IS NULL THEN 1 ELSE 0 END) AS superseded_versions
FROM (SELECT *, count(*) AS n FROM product_product GROUP BY ALL) GROUP BY source_company
UNION ALL
SELECT 'sale_order' AS table_name, source_company, sum(n) AS rows, count(DISTINCT id) + max(CASE WHEN id IS NULL THEN 1 ELSE 0 END) AS distinct_keys,
       sum(n) - count(*) AS exact_repeats, count(*) - count(DISTINCT id) - max(CASE WHEN id IS NULL THEN 1 ELSE 0 END) AS superseded_versions
FROM (SELECT *, count(*) AS n FROM sale_order GROUP BY ALL) GROUP BY source_company
UNION ALL
SELECT 'sale_order_line' AS table_name, source_company, sum(n) AS rows, count(DISTINCT id) + max(CASE WHEN id IS NULL THEN 1 ELSE 0 END) AS distinct_keys,
       sum(n) - count(*) AS exact_repeats, count(*) - count(DISTINCT id) - max(CASE WHEN id IS NULL THEN 1 ELSE 0 END) AS superseded_versions
FROM (SELECT *, count(*) AS n FROM sale_order_line GROUP BY ALL) GROUP BY source_company
UNION ALL
SELECT 'stock_move' AS table_name, source_company, sum(n) AS rows, count(DISTINCT id) + max(CASE WHEN id IS NULL THEN 1 ELSE 0 END) AS distinct_keys,
       sum(n) - count(*) AS exact_repeats, count(*) - count(DISTINCT id) - max(CASE WHEN id IS NULL THEN 1 ELSE 0 END) AS superseded_versions
FROM (SELECT *, count(*) AS n FROM stock_move GROUP BY ALL) GROUP BY source_company
UNION ALL
SELECT 'account_move' AS table_name, source_company, sum(n) AS rows, count(DISTINCT id) + max(CASE WHEN id IS NULL THEN 1 ELSE 0 END) AS distinct_keys,
       sum(n) - count(*) AS exact_repeats, count(*) - count(DISTINCT id) - max(CASE WHEN id IS NULL THEN 1 ELSE 0 END) AS superseded_versions
FROM (SELECT *, count(*) AS n FROM account_move GROUP BY ALL) GROUP BY source_company
UNION ALL
SELECT 'account_move_line' AS table_name, source_company, sum(n) AS rows, count(DISTINCT id) + max(CASE WHEN id IS NULL THEN 1 ELSE 0 END) AS distinct_keys,
       sum(n) - count(*) AS exact_repeats, count(*) - count(DISTINCT id) - max(CASE WHEN id IS NULL THEN 1 ELSE 0 END) AS superseded_versions
FROM (SELECT *, count(*) AS n FROM account_move_line GROUP BY ALL) GROUP BY source_company
)
