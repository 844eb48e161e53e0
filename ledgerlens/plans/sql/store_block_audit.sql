-- uses: store_blocks
WITH checked AS (
    SELECT *, row_number() OVER (PARTITION BY city, is_full ORDER BY first_row_ord) AS turn
    FROM store_blocks),
faults AS (
    SELECT first_row_ord,
           unnest(if(is_full, [if(city IS NULL, 'no_city', NULL),
                               if(list_unique(cities) > 1, 'mixed_city', NULL),
                               if(measures IS DISTINCT FROM place_names, 'measure_mismatch', NULL),
                               if(list_count(figures) < 3, 'missing_value', NULL),
                               if(city IS NOT NULL AND turn > 1, 'repeated_city', NULL)],
                     ['short_block'])) AS fault,
           source_file, city
    FROM checked)
FROM faults WHERE fault IS NOT NULL
