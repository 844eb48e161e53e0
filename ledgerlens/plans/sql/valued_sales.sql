-- uses: taxable_sales
SELECT s.*, exchange_rate,
       round(customer_price::DECIMAL(38,4) * units * exchange_rate, 6) AS customer_gross,
       round(royalty_price::DECIMAL(38,4) * units * exchange_rate, 6) AS net_revenue,
       round(net_revenue * tax_rate, 6) AS tax,
       net_revenue - tax AS after_tax,
       round(after_tax * commission, 6) AS fee,
       after_tax - fee AS royalty
FROM taxable_sales s
JOIN fx_rates x ON x.currency = s.currency AND x.rate_month = s.sale_month
