-- uses: valued_sales, booked_costs, recoupment_ledger
WITH entries AS (
    SELECT region, rights_holder, title, sale_month AS ledger_month, royalty
    FROM valued_sales WHERE received_at < TIMESTAMP '2016-01-01'
    UNION ALL BY NAME FROM booked_costs),
monthly AS (
    SELECT region, rights_holder, title, ledger_month,
           coalesce(sum(recoupable), 0) AS recoupable, coalesce(sum(royalty), 0) AS royalty
    FROM entries GROUP BY ALL),
running AS (
    SELECT *, greatest(sum(recoupable + royalty) OVER account, 0) AS positive_balance
    FROM monthly WINDOW account AS (PARTITION BY region, rights_holder, title ORDER BY ledger_month)),
stated AS (
    SELECT *, positive_balance - lag(positive_balance, 1, 0) OVER account AS payment_owed
    FROM running WINDOW account AS (PARTITION BY region, rights_holder, title ORDER BY ledger_month))
SELECT region, rights_holder, title, ledger_month, s.royalty IS NULL AS is_new,
       coalesce(s.royalty, 0) AS stated_royalty, r.royalty AS restated_royalty,
       coalesce(s.payment_owed, 0) AS stated_payment, r.payment_owed AS restated_payment,
       restated_payment - stated_payment AS adjustment
FROM recoupment_ledger r LEFT JOIN stated s USING (region, rights_holder, title, ledger_month)
WHERE ledger_month < DATE '2016-01-01' AND (is_new OR stated_royalty <> restated_royalty OR adjustment <> 0)
