-- uses: contract_months
WITH covered AS (
    SELECT DISTINCT vendor_id, region,
           unnest(generate_series(date_trunc('month', least(start_date, end_date)),
                                  date_trunc('month', greatest(start_date, end_date)),
                                  INTERVAL 1 MONTH)) AS covered_month
    FROM title_contracts
    WHERE COLUMNS(['vendor_id', 'region', 'rights_holder', 'title', 'regime', 'commission']) IS NOT NULL),
gaps AS (
    SELECT vendor_id, region, (covered_month + INTERVAL 1 MONTH)::DATE AS first_month,
           (lead(covered_month) OVER (PARTITION BY vendor_id, region ORDER BY covered_month)
            - INTERVAL 1 MONTH)::DATE AS last_month
    FROM covered QUALIFY first_month <= last_month)
SELECT gaps.*, (date_diff('month', first_month, last_month) + 1)::INT AS n_months,
       count(DISTINCT contract_month) FILTER (contract_month BETWEEN first_month AND last_month)::INT
           AS bridged_months
FROM gaps JOIN contract_months USING (vendor_id, region) GROUP BY ALL
