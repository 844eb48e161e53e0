-- uses: conformed_sales
SELECT feed, provider,
       CASE WHEN provider IN ('NET NOW', 'GVT') THEN 'domestic'
            WHEN provider IN ('APPLE', 'Google Play', 'YouTube') THEN 'offshore' ELSE 'none' END AS tax_class,
       count(*) AS n_sales, min(sale_ts) AS first_sale_ts, max(sale_ts) AS last_sale_ts
FROM conformed_sales GROUP BY ALL
