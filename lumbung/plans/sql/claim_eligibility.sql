-- Eligibility flags per distinct claim row.
WITH c AS (SELECT DISTINCT * FROM claim),
p AS (SELECT DISTINCT ON (policy_id) * FROM insurance_policy ORDER BY policy_id),
allowed(jenis_product, claim_type) AS (VALUES
  ('Asuransi Jiwa', 'Death Benefit'), ('Asuransi Jiwa', 'Terminal Illness'),
  ('Asuransi Jiwa', 'Critical Illness'), ('Asuransi Jiwa', 'Disability'),
  ('Asuransi Kesehatan', 'Medical Reimbursement'), ('Asuransi Kesehatan', 'Surgery'),
  ('Asuransi Kesehatan', 'Hospital Cash'), ('Asuransi Kesehatan', 'Outpatient Treatment'),
  ('Asuransi Pendidikan', 'Education Fund'), ('Asuransi Pendidikan', 'Scholarship'),
  ('Asuransi Pendidikan', 'Education Protection'),
  ('Asuransi Properti', 'Fire Damage'), ('Asuransi Properti', 'Natural Disaster'),
  ('Asuransi Properti', 'Theft'), ('Asuransi Properti', 'Property Damage'),
  ('Asuransi Kendaraan', 'Accident'), ('Asuransi Kendaraan', 'Theft'),
  ('Asuransi Kendaraan', 'Third Party Liability'), ('Asuransi Kendaraan', 'Total Loss')),
j AS (
  SELECT c.claim_id, c.status, c.claim_type, c.claim_date, c.claim_amount,
    p.policy_id IS NOT NULL AS found, p.status AS pstatus, p.tanggal_mulai, p.tanggal_berakhir, p.sum_assured,
    pr.jenis_product
  FROM c LEFT JOIN p ON c.policy_id = p.policy_id
  LEFT JOIN insurance_product pr ON p.product_id = pr.product_id
),
f AS (
  SELECT claim_id, status, found AS policy_found,
    CASE WHEN found THEN pstatus IN ('Active', 'Matured') END AS status_ok,
    CASE WHEN found THEN tanggal_mulai <= claim_date
      AND claim_date <= LEAST(COALESCE(tanggal_berakhir, DATE '2025-07-09'), DATE '2025-07-09') END AS date_ok,
    CASE WHEN found THEN EXISTS (SELECT 1 FROM allowed a WHERE a.jenis_product = j.jenis_product AND a.claim_type = j.claim_type) END AS type_ok,
    CASE WHEN found THEN claim_amount <= sum_assured END AS amount_ok
  FROM j
)
SELECT *, COALESCE(policy_found AND status_ok AND date_ok AND type_ok AND amount_ok, FALSE) AS eligible FROM f
