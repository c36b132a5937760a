-- Customer invoices shared among the orders that their origin names, exact to the cent.
WITH named AS (
  SELECT i.source_company, i.move_id, i.move_name, o.sale_order_id, o.order_number, i.amount_total AS invoice_total,
         CAST(coalesce(i.amount_total, 0) * 100 AS HUGEINT) AS cents,
         CAST(greatest(coalesce(o.amount_total, 0), 0) * 100 AS HUGEINT) AS own
  FROM stg_account_move i JOIN stg_sale_order o ON o.source_company = i.source_company
   AND list_contains(list_transform(string_split(i.invoice_origin, ','), lambda part: trim(part)), o.order_number)
  WHERE i.move_type = 'out_invoice'),
weighed AS (
  SELECT *, CASE WHEN max(own) OVER invoice = 0 THEN 1 ELSE own END AS weight
  FROM named WINDOW invoice AS (PARTITION BY source_company, move_id)),
shared AS (
  SELECT *, abs(cents) * weight AS part, CAST(sum(weight) OVER (PARTITION BY source_company, move_id) AS HUGEINT) AS whole
  FROM weighed),
cut AS (SELECT *, part // whole AS share, part % whole AS lost FROM shared)
SELECT source_company, move_id, move_name, sale_order_id, order_number, invoice_total,
       CAST(sign(cents) * (share + CASE WHEN row_number() OVER (PARTITION BY source_company, move_id ORDER BY lost DESC, sale_order_id)
         <= abs(cents) - sum(share) OVER (PARTITION BY source_company, move_id) THEN 1 ELSE 0 END) AS DECIMAL(20, 0)) * 0.01 AS allocated_amount
FROM cut
