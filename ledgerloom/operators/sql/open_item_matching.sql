-- Open debit and credit lines of equal partner, account and amount, paired in order of date.
WITH items AS (
  SELECT source_company, id, account_id, partner_id, date, balance, 'account_move_line' AS origin
  FROM (SELECT * FROM account_move_line
        QUALIFY row_number() OVER (PARTITION BY source_company, id ORDER BY write_date DESC) = 1)
  WHERE parent_state = 'posted' AND account_internal_type IN ('receivable', 'payable') AND matching_number IS NULL AND balance <> 0
  UNION ALL
  SELECT source_company, id, account_id, partner_id, date, balance, 'open_payment_line'
  FROM (SELECT * FROM open_payment_line
        QUALIFY row_number() OVER (PARTITION BY source_company, id ORDER BY write_date DESC) = 1)
  WHERE parent_state = 'posted' AND account_internal_type IN ('receivable', 'payable') AND matching_number IS NULL AND balance <> 0),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY source_company, account_id, partner_id, balance ORDER BY date, origin, id) AS place
  FROM items)
SELECT d.source_company, d.origin AS debit_table, d.id AS debit_line_id, c.origin AS credit_table, c.id AS credit_line_id,
       d.account_id, d.partner_id, d.balance AS amount, c.date - d.date AS days_apart
FROM numbered d JOIN numbered c
  ON c.source_company = d.source_company AND c.account_id = d.account_id AND c.partner_id = d.partner_id
 AND c.balance = -d.balance AND c.place = d.place
WHERE d.balance > 0
