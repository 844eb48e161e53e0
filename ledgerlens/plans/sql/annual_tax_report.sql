-- uses: royalty_accrual
SELECT *, tax::DOUBLE / nullif(net_revenue, 0)::DOUBLE AS effective_rate
FROM (SELECT year(sale_ts)::INT AS tax_year, regime,
             if(provider IN ('NET NOW', 'GVT'), 'domestic', 'offshore') AS tax_class,
             count(DISTINCT rights_holder) AS n_holders, sum(net_revenue) AS net_revenue, sum(tax) AS tax,
             sum(fee) AS fee, sum(royalty) AS royalty
      FROM royalty_accrual WHERE tax IS NOT NULL GROUP BY ALL)
