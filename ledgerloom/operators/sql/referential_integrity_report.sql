-- Foreign ids that do not resolve within their company, per relation.
WITH aml AS (SELECT * FROM account_move_line
             QUALIFY row_number() OVER (PARTITION BY source_company, id ORDER BY write_date DESC) = 1),
     am AS (SELECT * FROM account_move
            QUALIFY row_number() OVER (PARTITION BY source_company, id ORDER BY write_date DESC) = 1),
     aa AS (SELECT DISTINCT source_company, id FROM account_account),
     rp AS (SELECT DISTINCT source_company, id FROM res_partner),
     pp AS (SELECT DISTINCT source_company, id FROM product_product),
     sm AS (SELECT DISTINCT source_company, id FROM stock_move),
     so AS (SELECT * FROM sale_order
            QUALIFY row_number() OVER (PARTITION BY source_company, id ORDER BY write_date DESC) = 1),
     sol AS (SELECT * FROM sale_order_line
             QUALIFY row_number() OVER (PARTITION BY source_company, id ORDER BY write_date DESC) = 1)
SELECT 'account_move_line.move_id' AS relation, count(c.move_id) AS checked_rows,
       count(c.move_id) FILTER (WHERE NOT EXISTS (SELECT 1 FROM am p WHERE p.source_company = c.source_company AND p.id = c.move_id)) AS dangling_rows
FROM aml c
UNION ALL
SELECT 'account_move_line.account_id', count(c.account_id),
       count(c.account_id) FILTER (WHERE NOT EXISTS (SELECT 1 FROM aa p WHERE p.source_company = c.source_company AND p.id = c.account_id))
FROM aml c
UNION ALL
SELECT 'account_move_line.partner_id', count(c.partner_id),
       count(c.partner_id) FILTER (WHERE NOT EXISTS (SELECT 1 FROM rp p WHERE p.source_company = c.source_company AND p.id = c.partner_id))
FROM aml c
UNION ALL
SELECT 'account_move_line.product_id', count(c.product_id),
       count(c.product_id) FILTER (WHERE NOT EXISTS (SELECT 1 FROM pp p WHERE p.source_company = c.source_company AND p.id = c.product_id))
FROM aml c
UNION ALL
SELECT 'account_move_line.stock_move_id', count(c.stock_move_id),
       count(c.stock_move_id) FILTER (WHERE NOT EXISTS (SELECT 1 FROM sm p WHERE p.source_company = c.source_company AND p.id = c.stock_move_id))
FROM aml c
UNION ALL
SELECT 'sale_order.partner_id', count(c.partner_id),
       count(c.partner_id) FILTER (WHERE NOT EXISTS (SELECT 1 FROM rp p WHERE p.source_company = c.source_company AND p.id = c.partner_id))
FROM so c
UNION ALL
SELECT 'sale_order_line.order_id', count(c.order_id),
       count(c.order_id) FILTER (WHERE NOT EXISTS (SELECT 1 FROM so p WHERE p.source_company = c.source_company AND p.id = c.order_id))
FROM sol c
UNION ALL
SELECT 'sale_order_line.product_id', count(c.product_id),
       count(c.product_id) FILTER (WHERE NOT EXISTS (SELECT 1 FROM pp p WHERE p.source_company = c.source_company AND p.id = c.product_id))
FROM sol c
UNION ALL
SELECT 'stock_move.product_id', count(c.product_id),
       count(c.product_id) FILTER (WHERE NOT EXISTS (SELECT 1 FROM pp p WHERE p.source_company = c.source_company AND p.id = c.product_id))
FROM (SELECT * FROM stock_move
      QUALIFY row_number() OVER (PARTITION BY source_company, id ORDER BY write_date DESC) = 1) c
