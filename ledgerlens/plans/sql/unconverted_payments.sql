-- uses: recoupment_ledger
WITH owed AS (
    SELECT rights_holder, ledger_month, unnest(['BRL', 'MXN']) AS payout_currency, count(*) AS n_accounts,
           sum(payment_owed) AS payment_owed
    FROM recoupment_ledger GROUP BY rights_holder, ledger_month)
SELECT rights_holder, ledger_month, payout_currency,
       CASE WHEN count(rate_month) = 0 THEN 'missing' WHEN count(rate_month) > 1 THEN 'repeated'
            WHEN count(*) FILTER (exchange_rate <> 0) = 0 THEN 'unusable' END AS problem,
       n_accounts, payment_owed
FROM owed LEFT JOIN fx_rates ON currency = payout_currency AND rate_month = ledger_month
GROUP BY ALL HAVING problem IS NOT NULL
