WITH historic AS (
    SELECT * EXCLUDE (remark, report_file, received_at) FROM apple_feed WHERE report_file = 'historic'),
recent AS (
    SELECT * EXCLUDE (remark, report_file, received_at) FROM apple_feed WHERE report_file = 'current'),
tagged AS (
    SELECT download_date_pst, 'historic' AS tag FROM historic
    UNION ALL SELECT download_date_pst, 'current' FROM recent
    UNION ALL SELECT download_date_pst, 'shared' FROM (FROM historic INTERSECT ALL FROM recent)),
counted AS (
    SELECT date_trunc('month', download_date_pst)::DATE AS sale_month,
           count(*) FILTER (tag = 'historic') AS historic_rows,
           count(*) FILTER (tag = 'current') AS current_rows,
           count(*) FILTER (tag = 'shared') AS shared_rows
    FROM tagged GROUP BY ALL)
SELECT *, historic_rows - shared_rows AS only_historic, current_rows - shared_rows AS only_current
FROM counted
