-- uses: clean_sales
SELECT sale_ts::DATE AS sale_date, provider, count(*) FILTER (NOT late) AS n_sales,
       coalesce(sum(units) FILTER (NOT late), 0)::BIGINT AS units, count(*) FILTER (late) AS n_late
FROM (SELECT *, received_at::DATE - sale_ts::DATE > 45 AS late FROM clean_sales) GROUP BY ALL
