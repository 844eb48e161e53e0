-- uses: store_measure_table, city_entries, city_feature_table
WITH grid AS (
    SELECT statistic, unnest((SELECT list(DISTINCT measure) FROM store_measure_table)) AS measure
    FROM (SELECT DISTINCT statistic FROM city_entries)),
shared AS (
    SELECT measure, statistic, count(*) AS n,
           if(count(DISTINCT stat_value) > 1 AND count(DISTINCT measure_value) > 1,
              corr(stat_value, measure_value), NULL) AS r
    FROM city_feature_table JOIN store_measure_table USING (city)
    WHERE stat_value IS NOT NULL AND measure_value IS NOT NULL GROUP BY ALL)
SELECT measure, statistic, measure || ' vs. ' || statistic AS label, coalesce(n, 0) AS n_cities, r,
       row_number() OVER (ORDER BY round(abs(r), 6) DESC NULLS LAST, measure, statistic) AS corr_rank
FROM grid LEFT JOIN shared USING (measure, statistic)
