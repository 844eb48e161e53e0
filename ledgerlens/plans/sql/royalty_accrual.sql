-- uses: valued_sales
SELECT feed, vendor_id, sale_ts, sale_month, country_code, region, provider, product_type, flavor, currency,
       title, rights_holder, regime, commission, units, exchange_rate,
       customer_gross, net_revenue, tax, after_tax, fee, royalty
FROM valued_sales
