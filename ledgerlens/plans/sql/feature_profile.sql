-- uses: city_feature_table
SELECT statistic, count(stat_value) AS n_present, count(*) - count(stat_value) AS n_missing,
       avg(stat_value) AS mean_value, min(stat_value) AS min_value, max(stat_value) AS max_value,
       CASE WHEN n_missing > 0 THEN 'incomplete' WHEN min_value = max_value THEN 'constant' ELSE 'used' END
           AS status
FROM city_feature_table GROUP BY statistic
