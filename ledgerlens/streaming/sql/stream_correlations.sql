-- uses: correlation_report
SELECT measure, statistic, n_cities, r FROM correlation_report
