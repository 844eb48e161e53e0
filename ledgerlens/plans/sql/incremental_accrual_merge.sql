-- uses: valued_sales
SELECT region, rights_holder, title, sale_month, count(*) AS accrual_rows, sum(units)::BIGINT AS units,
       sum(net_revenue) AS net_revenue, sum(royalty) AS royalty,
       year(min(received_at))::INT AS first_batch, year(max(received_at))::INT AS last_batch
FROM valued_sales GROUP BY ALL
