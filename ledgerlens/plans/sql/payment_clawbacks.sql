-- uses: recoupment_ledger
WITH negative AS (
    SELECT *, max(positive_balance) OVER (PARTITION BY region, rights_holder, title ORDER BY ledger_month
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS peak_balance
    FROM recoupment_ledger QUALIFY payment_owed < 0)
SELECT region, rights_holder, title, n.ledger_month, n.recoupable, n.royalty, n.payment_owed, peak_balance,
       peak_balance - n.positive_balance AS overpaid,
       min(l.ledger_month) FILTER (l.ledger_month > n.ledger_month AND l.positive_balance >= peak_balance)
           AS recovered_month
FROM negative n JOIN recoupment_ledger l USING (region, rights_holder, title) GROUP BY ALL
