-- Posted lines whose header is missing or not posted.
SELECT l.source_company, l.gl_line_id, l.move_id, l.posting_date, l.debit, l.credit,
       CASE WHEN h.id IS NULL THEN 'missing header'
            WHEN h.state IS NULL THEN 'header NULL'
            ELSE 'header ' || h.state END AS reason
FROM stg_account_move_line l
LEFT JOIN (SELECT id, source_company, state FROM account_move
           QUALIFY row_number() OVER (PARTITION BY source_company, id ORDER BY write_date DESC) = 1) h
       ON h.source_company = l.source_company AND h.id = l.move_id
WHERE h.id IS NULL OR h.state IS NULL OR h.state <> 'posted'
