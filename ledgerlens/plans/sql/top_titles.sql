-- uses: royalty_accrual
WITH charts AS (
    SELECT *, row_number() OVER (PARTITION BY region, sale_month ORDER BY net_revenue DESC, title) AS place
    FROM (SELECT region, sale_month, title, coalesce(sum(net_revenue), 0) AS net_revenue
          FROM royalty_accrual GROUP BY ALL))
SELECT c.region, c.sale_month, c.place::INT AS place, c.title, c.net_revenue, p.place AS previous_place
FROM charts c
LEFT JOIN charts p
    ON p.region = c.region AND p.title = c.title AND p.sale_month + INTERVAL 1 MONTH = c.sale_month
WHERE c.place <= 10
