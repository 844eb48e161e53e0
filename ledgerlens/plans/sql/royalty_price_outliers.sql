-- uses: clean_sales
SELECT feed, vendor_id, sale_ts, currency, product_type, flavor, royalty_price,
       quantile_disc(abs(royalty_price), 0.5) OVER peers AS median_price, count(*) OVER peers AS n_peers
FROM clean_sales
WHERE COLUMNS(['royalty_price', 'currency', 'product_type', 'flavor']) IS NOT NULL
WINDOW peers AS (PARTITION BY feed, currency, product_type, flavor, year(sale_ts))
QUALIFY abs(royalty_price) > median_price * 10 OR abs(royalty_price) < median_price * 0.1
