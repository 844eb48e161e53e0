-- uses: clean_sales, valued_sales
WITH copies AS (
    SELECT vendor_id, sale_month, country_code, currency, provider, royalty_price, units, count(*) AS n
    FROM clean_sales GROUP BY ALL),
accrued AS (
    SELECT vendor_id, sale_month, country_code, currency, provider, royalty_price, units,
           count(*) AS n_rows, coalesce(sum(royalty), 0) AS total,
           first(coalesce(royalty, 0) ORDER BY abs(royalty) DESC NULLS LAST, royalty DESC) AS largest
    FROM valued_sales GROUP BY ALL)
SELECT vendor_id, sale_month, sum(n)::BIGINT AS n_sales, sum(n_rows)::BIGINT AS accrual_rows,
       sum(total) AS royalty, sum(total - n * largest) AS excess_royalty
FROM copies c JOIN accrued a USING (vendor_id, sale_month, country_code, currency)
WHERE c.provider IS NOT DISTINCT FROM a.provider AND c.royalty_price IS NOT DISTINCT FROM a.royalty_price
  AND c.units IS NOT DISTINCT FROM a.units AND n_rows > n
GROUP BY ALL
