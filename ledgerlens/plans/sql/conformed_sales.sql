SELECT 'apple' AS feed, vendor_identifier AS vendor_id, units, customer_price, royalty_price,
       download_date_pst AS sale_ts, customer_currency AS currency, country_code,
       product_type_identifier AS product_type, asset_content_flavor AS flavor, provider, received_at
FROM apple_feed
UNION ALL
SELECT 'cable', vendor_identifier, units, customer_price, royalty_price, download_date_pst,
       customer_currency, country_code, product_type_identifier, asset_content_flavor, provider, received_at
FROM cable_feed
UNION ALL
SELECT 'google', vendor_upc, 1, retail_price_usd, final_partner_earnings_usd, transaction_date, 'USD',
       country, CASE transaction_type WHEN 'VOD' THEN 'D' WHEN 'EST' THEN 'M' END, resolution,
       purchase_location, received_at
FROM google_feed
