-- Raw ledger debits as integer cents, converted back to amounts with two decimals.
SELECT source_company, id AS line_id, CAST(debit * 100 AS BIGINT) AS cents,
       CAST(CAST(CAST(debit * 100 AS BIGINT) AS DECIMAL(24, 0)) * 0.01 AS DECIMAL(24, 2)) AS amount
FROM account_move_line
