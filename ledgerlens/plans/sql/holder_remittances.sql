-- uses: holder_statements
WITH history AS (
    SELECT s.rights_holder, s.ledger_month, s.payment_owed, s.owed_to_date,
           greatest(max(earlier.owed_to_date), 0) AS paid_before
    FROM holder_statements s
    LEFT JOIN holder_statements earlier
        ON earlier.rights_holder = s.rights_holder AND earlier.ledger_month < s.ledger_month
    GROUP BY ALL)
SELECT * EXCLUDE (paid_before), greatest(paid_before, owed_to_date) AS paid_to_date,
       greatest(owed_to_date - paid_before, 0) AS remittance,
       greatest(paid_before - owed_to_date, 0) AS overpaid
FROM history
