-- Month ends January 2015 to June 2025: policies in force, their premium, and new policies, by type.
WITH p AS (SELECT DISTINCT ON (policy_id) * FROM insurance_policy ORDER BY policy_id),
t AS (SELECT p.*, pr.jenis_product FROM p LEFT JOIN insurance_product pr USING (product_id)),
m AS (
  SELECT CAST(x AS DATE) AS month_start, CAST(last_day(CAST(x AS DATE)) AS DATE) AS month_end
  FROM range(DATE '2015-01-01', DATE '2025-07-01', INTERVAL 1 MONTH) AS r(x)
),
g AS (
  SELECT month_end, jenis_product,
    count(*) FILTER (WHERE tanggal_mulai <= month_end AND (tanggal_berakhir IS NULL OR tanggal_berakhir >= month_end)) AS in_force,
    sum(premium) FILTER (WHERE tanggal_mulai <= month_end AND (tanggal_berakhir IS NULL OR tanggal_berakhir >= month_end)) AS premium_in_force,
    count(*) FILTER (WHERE tanggal_mulai BETWEEN month_start AND month_end) AS new_policies
  FROM m CROSS JOIN t GROUP BY month_end, jenis_product
)
SELECT * FROM g WHERE in_force > 0 OR new_policies > 0
