-- uses: recoupment_ledger, accrual_summary, royalty_balance
WITH ledger AS (SELECT region, ledger_month, sum(royalty) AS total FROM recoupment_ledger GROUP BY ALL),
summary AS (
    SELECT region, sale_month AS ledger_month, sum(royalty) AS total FROM accrual_summary GROUP BY ALL),
balance AS (SELECT region, ledger_month, sum(royalty) AS total FROM royalty_balance GROUP BY ALL)
SELECT region, ledger_month, ledger.total AS ledger_royalty, coalesce(summary.total, 0) AS summary_royalty,
       coalesce(balance.total, 0) AS balance_royalty, ledger_royalty - summary_royalty AS summary_gap,
       ledger_royalty - balance_royalty AS balance_gap, summary_gap = 0 AND balance_gap = 0 AS agrees
FROM ledger LEFT JOIN summary USING (region, ledger_month) LEFT JOIN balance USING (region, ledger_month)
