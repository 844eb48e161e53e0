-- uses: city_entries
SELECT city, statistic, count(*) AS n_entries, count(*) FILTER (changed) AS n_changes,
       first(stat_value ORDER BY row_ord) AS first_entry, last(stat_value ORDER BY row_ord) AS last_entry
FROM (SELECT *, row_number() OVER cell > 1 AND stat_value IS DISTINCT FROM lag(stat_value) OVER cell
                AS changed
      FROM city_entries WINDOW cell AS (PARTITION BY city, statistic ORDER BY row_ord))
GROUP BY ALL HAVING n_changes > 0
