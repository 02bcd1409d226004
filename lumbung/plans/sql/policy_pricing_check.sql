-- Term and tariff premium per distinct policy row, in whole units (integer cents arithmetic).
WITH p AS (SELECT DISTINCT * FROM insurance_policy),
t AS (
  SELECT p.*, pr.premi_dasar, (p.tanggal_berakhir - p.tanggal_mulai) AS days
  FROM p LEFT JOIN insurance_product pr USING (product_id)
),
x AS (
  SELECT *,
    CASE WHEN days % 365 = 0 AND days // 365 IN (1, 3, 5, 10, 15, 20) THEN CAST(days // 365 AS INTEGER) END AS term_years,
    CAST(COALESCE(premi_dasar, 1000000.00) AS DECIMAL(12,2)) AS base_premium
  FROM t
),
y AS (
  SELECT *, CAST((CAST(base_premium * 100 AS HUGEINT) * (10 + term_years)) // 1000 AS DECIMAL(12,2)) AS expected_premium
  FROM x
)
SELECT policy_id, term_years, base_premium, expected_premium, premium,
  premium = expected_premium AS premium_ok,
  tanggal_berakhir < DATE '2025-07-09' AS should_be_matured,
  CASE WHEN tanggal_berakhir IS NULL THEN NULL
       WHEN tanggal_berakhir < DATE '2025-07-09' AND status IS DISTINCT FROM 'Matured' THEN FALSE
       ELSE TRUE END AS status_ok
FROM y
