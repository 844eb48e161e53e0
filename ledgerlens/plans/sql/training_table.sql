-- uses: store_measure_table, normalized_features, city_entries
SELECT city, (ntile(5) OVER (ORDER BY city))::INT AS fold, measure_value AS revenue,
       coalesce(scaled, []) AS features
FROM store_measure_table
LEFT JOIN (SELECT city, list(scaled_value ORDER BY statistic) AS scaled FROM normalized_features GROUP BY ALL)
    USING (city)
WHERE measure = 'Faturamento' AND measure_value IS NOT NULL AND city IN (SELECT city FROM city_entries)
