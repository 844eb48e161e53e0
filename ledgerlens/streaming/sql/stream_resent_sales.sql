-- uses: conformed_sales
SELECT feed, date_trunc('month', sale_ts)::DATE AS sale_month,
       count(*) FILTER (delivery = 1) AS n_kept, count(*) FILTER (delivery > 1) AS n_resent
FROM (SELECT *, rank() OVER (PARTITION BY feed, vendor_id, units, customer_price, royalty_price, sale_ts,
                                          currency, country_code, product_type, flavor, provider
                             ORDER BY received_at) AS delivery
      FROM conformed_sales)
GROUP BY ALL
