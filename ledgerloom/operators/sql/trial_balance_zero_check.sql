-- Company months whose trial balance does not net to zero.
SELECT source_company, posting_month, CAST(sum(net_balance) AS DECIMAL(38, 2)) AS net, count(*) AS accounts
FROM fct_trial_balance
GROUP BY source_company, posting_month
HAVING sum(net_balance) <> 0
