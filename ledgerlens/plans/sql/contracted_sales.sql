-- uses: clean_sales, contract_months
SELECT s.*, c.region, c.title, c.rights_holder, c.regime, c.commission
FROM clean_sales s
JOIN country_regions r ON r.country_code = s.country_code
JOIN contract_months c
    ON c.vendor_id = s.vendor_id AND c.region = r.region AND c.contract_month = s.sale_month
