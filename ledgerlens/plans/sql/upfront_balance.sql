-- uses: royalty_accrual
WITH costs AS (
    SELECT title, rights_holder, coalesce(sum(encoding_usd::DECIMAL(38,6) + media_usd), 0) AS lifetime_cost
    FROM recoupable_costs WHERE cost_date IS NOT NULL GROUP BY ALL),
monthly AS (
    SELECT title, rights_holder, sale_month, coalesce(sum(units), 0) AS units,
           coalesce(sum(net_revenue), 0) AS net_revenue, coalesce(sum(royalty), 0) AS royalty
    FROM royalty_accrual GROUP BY ALL),
running AS (
    SELECT title, rights_holder, sale_month, lifetime_cost, royalty,
           (sum(units) OVER pair)::BIGINT AS cum_units, sum(net_revenue) OVER pair AS cum_net_revenue,
           sum(royalty) OVER pair AS cum_royalty
    FROM monthly JOIN costs USING (title, rights_holder)
    WINDOW pair AS (PARTITION BY title, rights_holder ORDER BY sale_month))
SELECT *, lifetime_cost + cum_royalty AS balance, greatest(balance, 0) AS positive_balance,
       positive_balance - lag(positive_balance, 1, 0) OVER pair AS payment_owed
FROM running WINDOW pair AS (PARTITION BY title, rights_holder ORDER BY sale_month)
