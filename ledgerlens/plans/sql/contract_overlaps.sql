-- uses: contract_months
WITH shared AS (
    SELECT vendor_id, region, contract_month, count(*) AS contracts
    FROM contract_months GROUP BY ALL HAVING contracts > 1),
runs AS (
    SELECT *, year(contract_month) * 12 + month(contract_month)
              - row_number() OVER (PARTITION BY vendor_id, region ORDER BY contract_month) AS run
    FROM shared)
SELECT vendor_id, region, min(contract_month) AS first_month, max(contract_month) AS last_month,
       count(DISTINCT contract_month)::INT AS n_months, max(contracts) AS max_contracts,
       count(DISTINCT rights_holder) AS n_holders
FROM runs JOIN contract_months USING (vendor_id, region, contract_month)
GROUP BY vendor_id, region, run
