-- uses: valued_sales
SELECT feed, rights_holder, sale_month, count(*) AS accrual_rows, sum(net_revenue) AS net_revenue,
       sum(royalty) AS royalty
FROM (FROM valued_sales
      QUALIFY rank() OVER (PARTITION BY feed, vendor_id, units, customer_price, royalty_price, sale_ts,
                                        currency, country_code, product_type, flavor, provider
                           ORDER BY received_at) > 1)
GROUP BY ALL
