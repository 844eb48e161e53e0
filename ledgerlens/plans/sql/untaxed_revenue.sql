-- uses: royalty_accrual
SELECT rights_holder, provider, regime, year(sale_ts)::INT AS tax_year,
       if(provider IN ('NET NOW', 'GVT', 'APPLE', 'Google Play', 'YouTube'),
          'missing_rate', 'unlisted_provider') AS reason,
       count(*) AS accrual_rows, sum(net_revenue) AS net_revenue
FROM royalty_accrual WHERE net_revenue IS NOT NULL AND tax IS NULL GROUP BY ALL
