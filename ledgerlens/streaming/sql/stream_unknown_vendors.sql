-- uses: clean_sales
SELECT vendor_id, count(*) AS n_sales, count(DISTINCT feed)::INT AS n_feeds,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM clean_sales ANTI JOIN title_contracts USING (vendor_id)
WHERE vendor_id IS NOT NULL GROUP BY ALL
