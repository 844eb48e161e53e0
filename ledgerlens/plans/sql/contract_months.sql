SELECT vendor_id, region, rights_holder, title, regime, commission,
       unnest(generate_series(date_trunc('month', min(least(start_date, end_date))),
                              date_trunc('month', max(greatest(start_date, end_date))),
                              INTERVAL 1 MONTH))::DATE AS contract_month
FROM title_contracts
WHERE COLUMNS(['vendor_id', 'region', 'rights_holder', 'title', 'regime', 'commission']) IS NOT NULL
GROUP BY vendor_id, region, rights_holder, title, regime, commission
