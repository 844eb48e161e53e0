-- uses: city_entries, store_measure_table, training_table
WITH described AS (SELECT DISTINCT city FROM city_entries),
stores AS (SELECT DISTINCT city FROM store_measure_table),
problems AS (
    SELECT city, CASE WHEN stores.city IS NULL THEN 'no_stores'
                      WHEN described.city IS NULL THEN 'no_statistics' ELSE 'no_revenue' END AS problem
    FROM described FULL JOIN stores USING (city) WHERE city NOT IN (SELECT city FROM training_table))
SELECT *, (SELECT min(d.city) FROM described d
           WHERE problem = 'no_statistics'
             AND lower(nfc_normalize(trim(d.city, ' '))) = lower(nfc_normalize(trim(p.city, ' '))))
          AS likely_city
FROM problems p
