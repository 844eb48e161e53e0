-- uses: royalty_accrual
SELECT sale_month, vendor_id, provider, country_code, title, region, rights_holder, product_type, flavor,
       sum(units)::BIGINT AS units, sum(customer_gross) AS customer_gross, sum(net_revenue) AS net_revenue,
       sum(tax) AS tax, sum(after_tax) AS after_tax, sum(fee) AS fee, sum(royalty) AS royalty
FROM royalty_accrual
WHERE provider IS NOT NULL AND product_type IS NOT NULL AND flavor IS NOT NULL
GROUP BY ALL
