-- uses: conformed_sales, contract_months
WITH sales AS MATERIALIZED (
    SELECT *, date_trunc('month', sale_ts)::DATE AS sale_month, row_number() OVER () AS sale
    FROM conformed_sales),
matches AS (
    SELECT sale, feed, sale_month, royalty_price, count(r.region) AS regions, count(c.region) AS contracts,
           count(t.regime) AS taxed, count(x.currency) AS converted
    FROM sales s
    LEFT JOIN country_regions r ON r.country_code = s.country_code
    LEFT JOIN contract_months c
        ON c.vendor_id = s.vendor_id AND c.region = r.region AND c.contract_month = sale_month
    LEFT JOIN tax_regimes t ON t.regime = c.regime AND t.tax_year = year(sale_month)
    LEFT JOIN fx_rates x ON x.currency = if(t.regime IS NULL, NULL, s.currency) AND x.rate_month = sale_month
    GROUP BY ALL),
outcomes AS (
    SELECT *, CASE WHEN royalty_price = 0 THEN 'zero_royalty' WHEN sale_month IS NULL THEN 'no_date'
                   WHEN year(sale_month) < 2013 THEN 'before_floor' WHEN regions = 0 THEN 'no_region'
                   WHEN contracts = 0 THEN 'no_contract' WHEN taxed = 0 THEN 'no_tax_rate'
                   WHEN converted = 0 THEN 'no_fx_rate' WHEN converted = 1 THEN 'accrued_once'
                   ELSE 'accrued_many' END AS outcome
    FROM matches)
SELECT feed, sale_month, outcome, count(*) AS n_sales,
       sum(if(outcome LIKE 'accrued%', converted, 0))::BIGINT AS accrual_rows
FROM outcomes GROUP BY ALL
