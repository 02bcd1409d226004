-- Approved claims up to each year after the policies' start year, against their premium.
WITH policy AS (
  SELECT DISTINCT policy_id, jenis_product, premium, tanggal_mulai, year(tanggal_mulai) AS start_year
  FROM insurance_policy LEFT JOIN insurance_product USING (product_id) WHERE tanggal_mulai <= DATE '2025-07-09'
),
cohort AS (
  SELECT jenis_product, start_year, count(*) AS policies, sum(premium) AS total_premium FROM policy GROUP BY ALL
),
paid AS (
  SELECT jenis_product, start_year, year(claim_date) - start_year AS y, max(approved_amount) AS approved
  FROM claim JOIN policy USING (policy_id)
  WHERE claim_date BETWEEN tanggal_mulai AND DATE '2025-07-09'
  GROUP BY claim_id, policy_id, claim_date, jenis_product, start_year
)
SELECT c.jenis_product, c.start_year, d.y AS development_year, policies, total_premium,
  count(p.y) AS cumulative_claims, COALESCE(sum(p.approved), 0) AS cumulative_approved,
  COALESCE(sum(p.approved), 0)::DOUBLE / NULLIF(total_premium, 0)::DOUBLE AS loss_ratio
FROM cohort c JOIN range(0, 200) d(y) ON d.y <= 2025 - c.start_year
LEFT JOIN paid p ON p.jenis_product IS NOT DISTINCT FROM c.jenis_product AND p.start_year = c.start_year AND p.y <= d.y
GROUP BY c.jenis_product, c.start_year, d.y, policies, total_premium
