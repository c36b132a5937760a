-- Cash on 2024-12-31 carried forward by the open documents of each week.
WITH due AS (
  SELECT source_company, amount_due_signed AS amount,
         CAST(date_trunc('week', greatest(coalesce(due_date, posting_date), DATE '2024-12-31')) AS DATE) AS week
  FROM stg_account_move
  WHERE posting_date <= DATE '2024-12-31' AND move_type <> 'entry' AND amount_due_signed <> 0
    AND payment_state IS DISTINCT FROM 'paid'),
weeks AS (
  SELECT source_company, CAST(unnest(generate_series(DATE '2024-12-30', max(week), INTERVAL 7 DAY)) AS DATE) AS week_start
  FROM due GROUP BY source_company)
SELECT w.source_company, w.week_start,
       coalesce((SELECT sum(amount) FROM due d WHERE d.source_company = w.source_company AND d.week = w.week_start AND amount > 0), 0) AS inflow,
       coalesce((SELECT -sum(amount) FROM due d WHERE d.source_company = w.source_company AND d.week = w.week_start AND amount < 0), 0) AS outflow,
       coalesce((SELECT sum(debit - credit) FROM fct_general_ledger g WHERE g.source_company = w.source_company
                 AND g.account_type = 'asset_cash' AND g.posting_date <= DATE '2024-12-31'), 0)
       + (SELECT sum(amount) FROM due d WHERE d.source_company = w.source_company AND d.week <= w.week_start) AS closing_cash
FROM weeks w
