-- uses: recoupment_ledger
WITH monthly AS (
    SELECT rights_holder, ledger_month, sum(net_change) AS net_change, sum(payment_owed) AS separate_payment
    FROM recoupment_ledger GROUP BY ALL),
running AS (
    SELECT *, sum(net_change) OVER (PARTITION BY rights_holder ORDER BY ledger_month) AS pooled_balance
    FROM monthly)
SELECT rights_holder, ledger_month, net_change, pooled_balance,
       greatest(pooled_balance, 0) - lag(greatest(pooled_balance, 0), 1, 0) OVER holder AS pooled_payment,
       separate_payment, pooled_payment - separate_payment AS difference
FROM running WINDOW holder AS (PARTITION BY rights_holder ORDER BY ledger_month)
