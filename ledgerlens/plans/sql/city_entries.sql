SELECT city, statistic, if(isfinite(stat_value), stat_value, NULL) AS stat_value, row_ord
FROM city_statistics WHERE city IS NOT NULL AND statistic IS NOT NULL
