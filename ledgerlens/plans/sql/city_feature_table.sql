-- uses: city_entries
WITH grid AS (
    SELECT city, unnest((SELECT list(DISTINCT statistic) FROM city_entries)) AS statistic
    FROM (SELECT DISTINCT city FROM city_entries))
SELECT city, statistic, first(stat_value ORDER BY row_ord DESC) AS stat_value
FROM grid LEFT JOIN city_entries USING (city, statistic) GROUP BY ALL
