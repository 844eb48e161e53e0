WITH checked AS (
    SELECT 'country_regions' AS sheet, [country_code] AS keys, [region] AS vals, false AS invalid
    FROM country_regions
    UNION ALL SELECT 'fx_rates', [currency, rate_month::TEXT], [exchange_rate::TEXT],
                     day(rate_month) <> 1 OR exchange_rate <= 0
    FROM fx_rates
    UNION ALL SELECT 'tax_regimes', [regime, tax_year::TEXT], [domestic_rate::TEXT, offshore_rate::TEXT],
                     least(domestic_rate, offshore_rate) < 0 OR greatest(domestic_rate, offshore_rate) > 1
    FROM tax_regimes
    UNION ALL SELECT 'title_contracts', [vendor_id, region, rights_holder, title, regime, commission::TEXT],
                     [start_date::TEXT, end_date::TEXT],
                     commission < 0 OR commission > 1 OR start_date > end_date
    FROM title_contracts
    UNION ALL SELECT 'recoupable_costs', [cost_date::TEXT, region, rights_holder, title],
                     [encoding_usd::TEXT, media_usd::TEXT], false
    FROM recoupable_costs),
by_key AS (
    SELECT sheet, keys, list_count(keys) = len(keys) AS whole, count(*) AS n,
           count(DISTINCT vals) AS variants,
           count(*) FILTER (list_count(vals) < len(vals)) AS blank, count(*) FILTER (invalid) AS invalid
    FROM checked GROUP BY ALL)
SELECT sheet, coalesce(sum(n), 0)::BIGINT AS n_rows,
       coalesce(sum(n) FILTER (NOT whole), 0)::BIGINT AS n_null_key,
       coalesce(sum(blank), 0)::BIGINT AS n_null_value, count(*) FILTER (whole AND n > 1) AS n_repeated_keys,
       count(*) FILTER (whole AND variants > 1) AS n_conflicting_keys,
       coalesce(sum(invalid), 0)::BIGINT AS n_invalid
FROM unnest(['country_regions', 'fx_rates', 'tax_regimes', 'title_contracts', 'recoupable_costs']) AS s(sheet)
LEFT JOIN by_key USING (sheet) GROUP BY ALL
