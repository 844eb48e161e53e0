-- uses: clean_sales
SELECT vendor_id FROM clean_sales s
WHERE NOT EXISTS (FROM title_contracts c WHERE c.vendor_id IS NOT DISTINCT FROM s.vendor_id)
