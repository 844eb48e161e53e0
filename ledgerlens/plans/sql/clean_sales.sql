-- uses: conformed_sales
SELECT *, date_trunc('month', sale_ts)::DATE AS sale_month
FROM conformed_sales
WHERE royalty_price IS DISTINCT FROM 0 AND sale_ts >= TIMESTAMP '2013-01-01'
