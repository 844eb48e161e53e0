SELECT date_trunc('month', cost_date)::DATE AS cost_month, title, rights_holder,
       sum(encoding_usd) AS encoding_usd, sum(media_usd) AS media_usd, sum(total) AS recoupable
FROM (SELECT *, encoding_usd::DECIMAL(38,6) + media_usd AS total FROM recoupable_costs)
WHERE total IS DISTINCT FROM 0 AND COLUMNS(['cost_date', 'title', 'rights_holder']) IS NOT NULL
GROUP BY ALL
