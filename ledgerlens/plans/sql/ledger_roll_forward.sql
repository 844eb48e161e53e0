-- uses: recoupment_ledger, close_period
SELECT region, rights_holder, title, ledger_month, coalesce(closing_balance, 0) AS brought_forward,
       recoupable, royalty, net_change, cum_balance, positive_balance, payment_owed
FROM recoupment_ledger LEFT JOIN close_period USING (region, rights_holder, title)
WHERE ledger_month >= DATE '2016-01-01'
