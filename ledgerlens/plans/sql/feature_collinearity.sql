-- uses: city_feature_table
WITH pairs AS (
    SELECT a.statistic AS statistic_a, b.statistic AS statistic_b,
           if(b.stat_value IS NULL, NULL, a.stat_value) AS x,
           if(a.stat_value IS NULL, NULL, b.stat_value) AS y
    FROM city_feature_table a JOIN city_feature_table b ON a.city = b.city AND a.statistic < b.statistic)
SELECT statistic_a, statistic_b, count(x) AS n_cities,
       if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS r,
       coalesce(round(abs(r), 6) >= 0.9, false) AS near_copy
FROM pairs GROUP BY statistic_a, statistic_b
