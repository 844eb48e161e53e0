-- uses: royalty_accrual
SELECT region, rights_holder, sale_month, count(*) AS accrual_rows, sum(customer_gross) AS customer_gross,
       sum(net_revenue) AS net_revenue, sum(tax) AS tax, sum(after_tax) AS after_tax, sum(fee) AS fee,
       sum(royalty) AS royalty
FROM royalty_accrual GROUP BY ALL
