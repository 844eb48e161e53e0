-- uses: royalty_accrual
SELECT *, (sum(units) OVER life)::BIGINT AS cum_units, sum(net_revenue) OVER life AS cum_net_revenue
FROM (SELECT title, sale_month, sum(units)::BIGINT AS units, sum(net_revenue) AS net_revenue
      FROM royalty_accrual GROUP BY ALL)
WINDOW life AS (PARTITION BY title ORDER BY sale_month)
