-- uses: royalty_accrual, booked_costs
SELECT region, rights_holder, title, sale_month AS ledger_month, 'royalty' AS entry_kind, vendor_id,
       royalty, NULL AS recoupable
FROM royalty_accrual
UNION ALL
SELECT region, rights_holder, title, ledger_month, 'cost', vendor_id, NULL, recoupable
FROM booked_costs
