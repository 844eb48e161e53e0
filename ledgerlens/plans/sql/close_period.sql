-- uses: recoupment_ledger
SELECT region, rights_holder, title, arg_max(cum_balance, ledger_month) AS closing_balance
FROM recoupment_ledger WHERE ledger_month < DATE '2016-01-01' GROUP BY ALL
