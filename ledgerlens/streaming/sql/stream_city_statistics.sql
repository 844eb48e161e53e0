-- uses: city_entries
SELECT *, count(*) OVER cell AS n_entries
FROM city_entries WINDOW cell AS (PARTITION BY city, statistic)
QUALIFY row_ord = max(row_ord) OVER cell
