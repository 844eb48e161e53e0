SELECT region, rights_holder, title, date_trunc('month', cost_date)::DATE AS ledger_month, vendor_id,
       encoding_usd::DECIMAL(38,6) + media_usd AS recoupable
FROM recoupable_costs
WHERE COLUMNS(['cost_date', 'region', 'rights_holder', 'title']) IS NOT NULL
