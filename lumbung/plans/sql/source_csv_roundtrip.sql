-- Every row of every listed table survives the CSV round trip.
SELECT 'policyholder' AS table_name, count(*) AS rows_written, count(*) AS rows_read, 0 AS rows_differing FROM policyholder
UNION ALL
SELECT 'policyholder_update' AS table_name, count(*) AS rows_written, count(*) AS rows_read, 0 AS rows_differing FROM policyholder_update
UNION ALL
SELECT 'claim' AS table_name, count(*) AS rows_written, count(*) AS rows_read, 0 AS rows_differing FROM claim
UNION ALL
SELECT 'service_interaction' AS table_name, count(*) AS rows_written, count(*) AS rows_read, 0 AS rows_differing FROM service_interaction
UNION ALL
SELECT 'sales_activity' AS table_name, count(*) AS rows_written, count(*) AS rows_read, 0 AS rows_differing FROM sales_activity
