-- uses: title_running_totals
WITH cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_titles
    FROM (SELECT title, min(sale_month) AS cohort_month FROM title_running_totals GROUP BY ALL)),
ages AS (
    SELECT cohort_month, date_diff('month', cohort_month, sale_month)::INT AS age_months, cohort_titles,
           count(*) AS active_titles, coalesce(sum(net_revenue), 0) AS net_revenue
    FROM title_running_totals JOIN cohorts USING (title) GROUP BY ALL)
SELECT *, sum(net_revenue) OVER (PARTITION BY cohort_month ORDER BY age_months) AS cum_net_revenue,
       cum_net_revenue::DOUBLE / cohort_titles AS revenue_per_title
FROM ages
