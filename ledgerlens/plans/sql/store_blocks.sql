WITH blocks AS (
    SELECT source_file, min(row_ord) AS first_row_ord, list(city ORDER BY row_ord) AS cities,
           list(measure ORDER BY row_ord) AS measures,
           list(if(isfinite(measure_value), measure_value, NULL) ORDER BY row_ord) AS figures
    FROM (SELECT *, (row_number() OVER (PARTITION BY source_file ORDER BY row_ord) - 1) // 3 AS block
          FROM store_measures)
    GROUP BY source_file, block)
SELECT *, cities[1] AS city, len(cities) = 3 AS is_full,
       first(measures) OVER (PARTITION BY source_file ORDER BY first_row_ord) AS place_names
FROM blocks
