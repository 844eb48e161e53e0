-- uses: recoupment_ledger
WITH calendar AS (
    SELECT region, rights_holder, title,
           unnest(generate_series(min(ledger_month), (SELECT max(ledger_month) FROM recoupment_ledger),
                                  INTERVAL 1 MONTH))::DATE AS ledger_month
    FROM recoupment_ledger GROUP BY region, rights_holder, title),
carried AS (
    SELECT c.*, l.* EXCLUDE (region, rights_holder, title, ledger_month),
           c.ledger_month > l.ledger_month AS is_filled
    FROM calendar c ASOF JOIN recoupment_ledger l USING (region, rights_holder, title, ledger_month))
SELECT * REPLACE (if(is_filled, 0, recoupable) AS recoupable, if(is_filled, 0, royalty) AS royalty,
                  if(is_filled, 0, net_change) AS net_change, if(is_filled, 0, payment_owed) AS payment_owed)
FROM carried
