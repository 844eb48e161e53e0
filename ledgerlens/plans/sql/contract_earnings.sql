-- uses: royalty_accrual
SELECT vendor_id, region, rights_holder, title, regime, commission, count(*) AS accrual_rows,
       sum(units)::BIGINT AS units, sum(net_revenue) AS net_revenue, sum(fee) AS fee, sum(royalty) AS royalty
FROM royalty_accrual
GROUP BY ALL
