-- uses: sales_without_metadata, clean_sales
WITH loose AS (
    SELECT vendor_id, listed,
           ltrim(translate(trim(vendor_id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'),
                 '0') AS form
    FROM (SELECT vendor_id, true AS listed FROM title_contracts
          UNION SELECT vendor_id, false FROM sales_without_metadata)),
unknown AS (
    SELECT vendor_id, (SELECT min(k.vendor_id) FROM loose k WHERE k.listed AND k.form = u.form) AS likely
    FROM loose u WHERE NOT listed)
SELECT u.vendor_id, count(*) AS n_sales, min(sale_ts) AS first_sale_ts, max(sale_ts) AS last_sale_ts,
       likely AS likely_vendor_id
FROM unknown u JOIN clean_sales s ON s.vendor_id IS NOT DISTINCT FROM u.vendor_id GROUP BY ALL
