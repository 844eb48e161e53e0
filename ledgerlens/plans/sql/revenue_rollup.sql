-- uses: royalty_accrual
SELECT depth, if(depth >= 1, year(sale_ts)::INT, NULL) AS sale_year, if(depth >= 2, region, NULL) AS region,
       if(depth >= 3, country_code, NULL) AS country_code, if(depth >= 4, provider, NULL) AS provider,
       count(*) AS accrual_rows, count(DISTINCT title) AS n_titles, sum(units)::BIGINT AS units,
       sum(customer_gross) AS customer_gross, sum(net_revenue) AS net_revenue, sum(fee) AS fee,
       sum(royalty) AS royalty
FROM (SELECT *, unnest([0, 1, 2, 3, 4]) AS depth FROM royalty_accrual) GROUP BY ALL
