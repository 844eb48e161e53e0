-- uses: contracted_sales
SELECT s.*, CASE WHEN provider IN ('NET NOW', 'GVT') THEN domestic_rate
                 WHEN provider IN ('APPLE', 'Google Play', 'YouTube') THEN offshore_rate END AS tax_rate
FROM contracted_sales s
JOIN tax_regimes t ON t.regime = s.regime AND t.tax_year = year(s.sale_ts)
