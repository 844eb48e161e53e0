-- uses: clean_sales
WITH monthly AS (
    SELECT currency, sale_month, count(*) AS n_sales,
           sum(royalty_price::DECIMAL(38,6) * units) AS local_revenue
    FROM clean_sales GROUP BY ALL),
gaps AS (
    SELECT m.currency, sale_month,
           CASE WHEN count(rate_month) = 0 THEN 'missing' WHEN count(rate_month) > 1 THEN 'repeated'
                WHEN count(*) FILTER (exchange_rate > 0) = 0 THEN 'unusable' END AS problem,
           n_sales, local_revenue
    FROM monthly m LEFT JOIN fx_rates x ON x.currency = m.currency AND rate_month = sale_month GROUP BY ALL),
valued AS (
    SELECT g.*, max(rate_month) AS fallback_date,
           first(exchange_rate ORDER BY rate_month DESC, exchange_rate DESC) AS fallback_rate
    FROM gaps g
    LEFT JOIN fx_rates x ON x.currency = g.currency AND rate_month < sale_month AND exchange_rate > 0
    WHERE problem IS NOT NULL GROUP BY ALL)
SELECT *, local_revenue::DOUBLE * fallback_rate::DOUBLE AS estimated_usd FROM valued
