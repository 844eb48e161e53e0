-- uses: conformed_sales
SELECT feed, received_at, count(*) AS n_sales,
       count(*) FILTER (vendor_id IS NULL OR units IS NULL OR customer_price IS NULL OR royalty_price IS NULL
                        OR sale_ts IS NULL OR currency IS NULL OR country_code IS NULL
                        OR product_type IS NULL OR flavor IS NULL OR provider IS NULL) AS n_incomplete,
       count(*) FILTER (royalty_price = 0) AS n_free,
       count(*) FILTER (units < 0 OR royalty_price < 0) AS n_refunds,
       count(*) FILTER (sale_ts < date_trunc('month', received_at) - INTERVAL 1 MONTH) AS n_late,
       min(sale_ts) AS first_sale_ts, max(sale_ts) AS last_sale_ts
FROM conformed_sales GROUP BY ALL
