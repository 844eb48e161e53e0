-- uses: store_blocks
WITH first_blocks AS (
    FROM store_blocks WHERE is_full AND city IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY city ORDER BY first_row_ord) = 1)
SELECT city, measure, last(figure ORDER BY place) AS measure_value
FROM (SELECT city, unnest(place_names) AS measure, unnest(figures) AS figure, unnest([1, 2, 3]) AS place
      FROM first_blocks)
WHERE measure IS NOT NULL GROUP BY ALL
