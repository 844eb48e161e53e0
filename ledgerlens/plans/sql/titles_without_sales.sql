-- uses: clean_sales
SELECT vendor_id FROM title_contracts c
WHERE NOT EXISTS (FROM clean_sales s WHERE s.vendor_id IS NOT DISTINCT FROM c.vendor_id)
