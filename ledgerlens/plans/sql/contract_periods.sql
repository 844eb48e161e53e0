-- uses: contract_months
SELECT vendor_id, region, rights_holder, title, regime, commission,
       min(contract_month) AS first_month, max(contract_month) AS last_month,
       max(tax_withholding) AS tax_withholding, max(now_tax) AS now_tax
FROM contract_months JOIN title_contracts USING (vendor_id, region, rights_holder, title, regime, commission)
GROUP BY ALL
