-- Ten products per company and order year with the highest confirmed line value.
SELECT source_company, order_year, CAST(rank AS INTEGER) AS rank, product_id, value, quantity
FROM (SELECT o.source_company, CAST(year(o.order_date) AS INTEGER) AS order_year, l.product_id,
             CAST(sum(l.subtotal) AS DECIMAL(28, 2)) AS value, CAST(sum(l.quantity_ordered) AS DECIMAL(28, 4)) AS quantity,
             row_number() OVER (PARTITION BY o.source_company, year(o.order_date)
                                ORDER BY sum(l.subtotal) DESC, l.product_id ASC) AS rank
      FROM stg_sale_order_line l
      JOIN stg_sale_order o ON o.source_company = l.source_company AND o.sale_order_id = l.sale_order_id
      WHERE o.order_state IN ('sale', 'done') AND (l.line_state IS NULL OR l.line_state <> 'cancel')
        AND l.product_id IS NOT NULL
      GROUP BY o.source_company, year(o.order_date), l.product_id)
WHERE rank <= 10
