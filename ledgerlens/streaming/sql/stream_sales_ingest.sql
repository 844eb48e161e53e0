-- uses: clean_sales
SELECT feed, sale_month, count(*) AS n_sales, sum(units)::BIGINT AS units,
       max(received_at) AS last_received_at
FROM clean_sales GROUP BY ALL
