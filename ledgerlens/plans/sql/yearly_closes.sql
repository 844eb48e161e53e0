-- uses: clean_sales, recoupment_ledger
WITH cuts AS (
    SELECT DISTINCT date_trunc('year', sale_month)::DATE AS cut FROM clean_sales
    UNION ALL
    SELECT DATE '2013-01-01' WHERE NOT EXISTS (FROM clean_sales))
SELECT region, rights_holder, title, ledger_month,
       first(cum_balance - net_change) OVER period AS brought_forward,
       recoupable, royalty, net_change, cum_balance, positive_balance, payment_owed
FROM recoupment_ledger ASOF JOIN cuts ON ledger_month >= cut
WINDOW period AS (PARTITION BY region, rights_holder, title, cut ORDER BY ledger_month)
