-- uses: ledger_calendar
SELECT rights_holder, ledger_month, count(*) FILTER (NOT is_filled) AS n_accounts,
       sum(royalty) AS royalty, sum(recoupable) AS recoupable, sum(payment_owed) AS payment_owed,
       coalesce(sum(payment_owed) FILTER (payment_owed < 0), 0) AS clawback,
       sum(positive_balance) AS owed_to_date,
       coalesce(sum(cum_balance) FILTER (cum_balance < 0), 0) AS unrecouped
FROM ledger_calendar GROUP BY ALL HAVING n_accounts > 0
