-- uses: contracted_sales
WITH own_rates AS (
    SELECT vendor_id, region, rights_holder, title, regime, commission,
           max(now_tax) AS now_tax, max(tax_withholding) AS tax_withholding
    FROM title_contracts GROUP BY ALL),
valued AS (
    SELECT region, rights_holder, title, sale_month,
           round(royalty_price::DECIMAL(38,4) * units * exchange_rate, 6) AS net_revenue,
           round(net_revenue * if(provider = 'NET NOW', now_tax, tax_withholding), 6) AS tax,
           net_revenue - tax AS after_tax, round(after_tax * commission, 6) AS fee
    FROM contracted_sales s
    JOIN own_rates USING (vendor_id, region, rights_holder, title, regime, commission)
    JOIN fx_rates x ON x.currency = s.currency AND x.rate_month = s.sale_month)
SELECT region, rights_holder, title, sale_month, count(*) AS accrual_rows, sum(net_revenue) AS net_revenue,
       sum(tax) AS tax, sum(after_tax) AS after_tax, sum(fee) AS fee, sum(after_tax - fee) AS royalty
FROM valued GROUP BY ALL
