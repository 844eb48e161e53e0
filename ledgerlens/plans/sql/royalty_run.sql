-- uses: accrual_summary, royalty_balance, recoupable_report, title_running_totals, sales_without_metadata, titles_without_sales
SELECT 'accrual_summary' AS report, count(*) AS row_count, coalesce(sum(royalty), 0) AS control_total
FROM accrual_summary
UNION ALL SELECT 'royalty_balance', count(*), coalesce(sum(payment_owed), 0) FROM royalty_balance
UNION ALL SELECT 'recoupable_report', count(*), coalesce(sum(recoupable), 0) FROM recoupable_report
UNION ALL SELECT 'title_running_totals', count(*), coalesce(sum(net_revenue), 0) FROM title_running_totals
UNION ALL SELECT 'sales_without_metadata', count(*), NULL FROM sales_without_metadata
UNION ALL SELECT 'titles_without_sales', count(*), NULL FROM titles_without_sales
