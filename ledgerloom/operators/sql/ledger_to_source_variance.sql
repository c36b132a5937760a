-- Invoice headers whose amounts differ from their journal lines.
SELECT * FROM (
  SELECT h.source_company, h.move_id, any_value(h.move_name) AS move_name, any_value(h.move_type) AS move_type,
         coalesce(any_value(h.amount_untaxed_signed), 0) AS header_untaxed,
         coalesce(sum(l.credit - l.debit) FILTER (coalesce(l.display_type, '') NOT IN ('tax', 'payment_term')), 0) AS lines_untaxed,
         coalesce(any_value(h.amount_tax_signed), 0) AS header_tax,
         coalesce(sum(l.credit - l.debit) FILTER (l.display_type = 'tax'), 0) AS lines_tax,
         coalesce(any_value(h.amount_total_signed), 0) AS header_total,
         coalesce(sum(l.debit - l.credit) FILTER (l.display_type = 'payment_term'), 0) AS lines_total
  FROM stg_account_move h
  LEFT JOIN stg_account_move_line l ON l.source_company = h.source_company AND l.move_id = h.move_id
  WHERE h.move_type <> 'entry'
  GROUP BY h.source_company, h.move_id)
WHERE header_untaxed <> lines_untaxed OR header_tax <> lines_tax OR header_total <> lines_total
