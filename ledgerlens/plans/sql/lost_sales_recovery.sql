-- uses: valued_sales, ledger_entries, recoupment_ledger
WITH lost AS (
    FROM clean_sales ANTI JOIN valued_sales USING (vendor_id, country_code, currency, sale_month)),
spellings AS (
    SELECT *, ltrim(translate(trim(code, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'),
                    '0') AS form
    FROM (SELECT 'vendor' AS kind, vendor_id AS code, true AS listed FROM title_contracts
          UNION SELECT 'country', country_code, true FROM country_regions
          UNION SELECT 'currency', currency, true FROM fx_rates
          UNION SELECT unnest(['vendor', 'country', 'currency']), unnest([vendor_id, country_code, currency]),
                       false FROM lost)),
repairs AS (
    SELECT kind, given.code, min(known.code) AS meant
    FROM spellings given JOIN spellings known USING (kind, form)
    WHERE known.listed AND NOT given.listed GROUP BY ALL HAVING count(*) = 1),
retried AS (
    SELECT * REPLACE (
        coalesce((SELECT meant FROM repairs WHERE kind = 'vendor' AND code = vendor_id), vendor_id) AS vendor_id,
        coalesce((SELECT meant FROM repairs WHERE kind = 'currency' AND code = currency), currency) AS currency,
        coalesce((SELECT meant FROM repairs WHERE kind = 'country' AND code = country_code),
                 country_code) AS country_code)
    FROM lost),
recovered AS (
    SELECT c.region, rights_holder, title, sale_month AS ledger_month, true AS added,
           round(royalty_price::DECIMAL(38,4) * units * exchange_rate, 6) AS net_revenue,
           CASE WHEN provider IN ('NET NOW', 'GVT') THEN domestic_rate
                WHEN provider IN ('APPLE', 'Google Play', 'YouTube') THEN offshore_rate END AS tax_rate,
           net_revenue - round(net_revenue * tax_rate, 6) AS after_tax,
           after_tax - round(after_tax * commission, 6) AS royalty
    FROM retried s
    JOIN country_regions r ON r.country_code = s.country_code
    JOIN contract_months c ON c.vendor_id = s.vendor_id AND c.region = r.region AND contract_month = sale_month
    JOIN tax_regimes t ON t.regime = c.regime AND t.tax_year = year(s.sale_ts)
    JOIN fx_rates x ON x.currency = s.currency AND x.rate_month = s.sale_month),
monthly AS (
    SELECT region, rights_holder, title, ledger_month, count(added) AS recovered_rows,
           coalesce(sum(net_revenue), 0) AS net_revenue, coalesce(sum(royalty) FILTER (added), 0) AS gained,
           coalesce(sum(recoupable), 0) + coalesce(sum(royalty), 0) AS net_change
    FROM (FROM ledger_entries UNION ALL BY NAME FROM recovered) GROUP BY ALL),
running AS (
    SELECT *, greatest(sum(net_change) OVER account, 0) AS positive_balance
    FROM monthly WINDOW account AS (PARTITION BY region, rights_holder, title ORDER BY ledger_month)),
restated AS (
    SELECT *, positive_balance - lag(positive_balance, 1, 0) OVER account AS new_payment
    FROM running WINDOW account AS (PARTITION BY region, rights_holder, title ORDER BY ledger_month))
SELECT region, rights_holder, title, ledger_month, recovered_rows, net_revenue, gained AS royalty,
       coalesce(payment_owed, 0) AS old_payment, new_payment, new_payment - old_payment AS adjustment
FROM restated LEFT JOIN recoupment_ledger USING (region, rights_holder, title, ledger_month)
WHERE recovered_rows > 0 OR adjustment <> 0
