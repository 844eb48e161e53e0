WITH RECURSIVE links AS (
    FROM (SELECT vendor_id, title FROM title_contracts UNION SELECT vendor_id, title FROM recoupable_costs)
    WHERE vendor_id IS NOT NULL AND title IS NOT NULL),
reach(title, vendor_id) AS (
    SELECT title, vendor_id FROM links
    UNION
    SELECT reach.title, far.vendor_id
    FROM reach JOIN links near ON near.vendor_id = reach.vendor_id JOIN links far ON far.title = near.title),
grouped AS (SELECT title, min(vendor_id) AS group_vendor_id, count(*) AS n_vendor_ids FROM reach GROUP BY ALL)
SELECT *, count(*) OVER (PARTITION BY group_vendor_id) AS n_titles FROM grouped
