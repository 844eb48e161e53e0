-- uses: ledger_entries
WITH monthly AS (
    SELECT region, rights_holder, title, ledger_month,
           coalesce(sum(recoupable), 0) AS recoupable, coalesce(sum(royalty), 0) AS royalty
    FROM ledger_entries GROUP BY ALL),
running AS (
    SELECT *, recoupable + royalty AS net_change,
           sum(recoupable + royalty) OVER account AS cum_balance
    FROM monthly WINDOW account AS (PARTITION BY region, rights_holder, title ORDER BY ledger_month))
SELECT *, greatest(cum_balance, 0) AS positive_balance,
       positive_balance - lag(positive_balance, 1, 0) OVER account AS payment_owed
FROM running WINDOW account AS (PARTITION BY region, rights_holder, title ORDER BY ledger_month)
