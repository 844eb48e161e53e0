-- uses: city_feature_table, feature_profile
SELECT city, statistic, (stat_value - mean_value) / (max_value - min_value) AS scaled_value
FROM city_feature_table JOIN feature_profile USING (statistic) WHERE status = 'used'
