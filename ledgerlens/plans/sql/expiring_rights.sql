-- uses: contract_months, royalty_accrual
WITH held AS (
    SELECT DISTINCT vendor_id, region, contract_month,
           date_diff('month', (SELECT max(sale_month) FROM royalty_accrual), contract_month) AS ahead
    FROM contract_months WHERE ahead >= 0),
unbroken AS (FROM held QUALIFY ahead + 1 = row_number() OVER (PARTITION BY vendor_id, region ORDER BY ahead)),
last_year AS (
    SELECT vendor_id, region, sum(net_revenue) AS revenue FROM royalty_accrual
    WHERE date_diff('month', sale_month, (SELECT max(sale_month) FROM royalty_accrual)) < 12 GROUP BY ALL)
SELECT vendor_id, region, max(contract_month) AS held_until, max(ahead)::INT AS months_left,
       coalesce(revenue, 0) AS trailing_revenue
FROM unbroken LEFT JOIN last_year USING (vendor_id, region) GROUP BY ALL HAVING months_left <= 12
