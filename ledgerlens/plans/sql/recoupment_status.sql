-- uses: recoupment_ledger
WITH accounts AS (
    SELECT region, rights_holder, title, min(ledger_month) AS first_month, max(ledger_month) AS last_month,
           sum(recoupable) AS total_cost, sum(royalty) AS total_royalty,
           arg_max(cum_balance, ledger_month) AS final_balance, min(cum_balance) AS lowest_balance,
           max(ledger_month) FILTER (cum_balance < 0) AS last_deficit
    FROM recoupment_ledger GROUP BY ALL),
recouped AS (
    SELECT a.* EXCLUDE (last_deficit),
           CASE WHEN final_balance < 0 THEN 'unrecouped'
                WHEN last_deficit IS NULL THEN 'never_in_deficit' ELSE 'recouped' END AS status,
           min(ledger_month) FILTER (ledger_month > last_deficit) AS recouped_month
    FROM accounts a JOIN recoupment_ledger USING (region, rights_holder, title) GROUP BY ALL)
SELECT *, date_diff('month', first_month, recouped_month)::INT AS months_to_recoup FROM recouped
