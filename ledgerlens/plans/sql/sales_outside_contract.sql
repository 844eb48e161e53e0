-- uses: clean_sales, contract_months
WITH sold AS (
    SELECT vendor_id, region, sale_month, count(*) AS n_sales, sum(units)::BIGINT AS units
    FROM clean_sales
    JOIN (SELECT DISTINCT * FROM country_regions WHERE region IS NOT NULL) USING (country_code)
    WHERE vendor_id IN (SELECT vendor_id FROM contract_months) GROUP BY ALL),
held AS (
    SELECT vendor_id, region, list(DISTINCT contract_month) AS held_months FROM contract_months GROUP BY ALL)
SELECT vendor_id, region, sale_month,
       CASE WHEN held_months IS NULL THEN 'unlicensed_region'
            WHEN list_min(held_months) > sale_month THEN 'before_start'
            WHEN list_max(held_months) < sale_month THEN 'after_end' ELSE 'in_gap' END AS reason,
       n_sales, units
FROM sold LEFT JOIN held USING (vendor_id, region)
WHERE held_months IS NULL OR NOT list_contains(held_months, sale_month)
