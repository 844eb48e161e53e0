-- uses: contract_months, booked_costs
WITH fed AS (SELECT DISTINCT region, rights_holder, title FROM contract_months),
orphans AS (
    SELECT region, rights_holder, title, count(*) AS n_costs, coalesce(sum(recoupable), 0) AS recoupable
    FROM booked_costs ANTI JOIN fed USING (region, rights_holder, title) GROUP BY ALL)
SELECT region, rights_holder, title,
       CASE WHEN NOT EXISTS (FROM fed WHERE fed.title = o.title) THEN 'unknown_title'
            WHEN NOT EXISTS (FROM fed WHERE fed.title = o.title AND fed.rights_holder = o.rights_holder)
            THEN 'other_holder' ELSE 'other_region' END AS reason,
       n_costs, recoupable
FROM orphans o
