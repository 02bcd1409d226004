-- The first warehouse load of 2025-07-09 restated over the sources: dimension members are
-- distinct source rows of business keys without conflicting rows; facts keep rows whose
-- required keys resolve (the calendar covers every transaction date).
WITH
ph AS (SELECT DISTINCT * FROM policyholder),
cust AS (
  SELECT *, CAST(date_part('year', age(DATE '2025-07-09', tanggal_lahir)) AS INTEGER) AS umur,
    CAST(DATE '2025-07-09' - tanggal_daftar AS INTEGER) AS lama_menjadi_pelanggan
  FROM ph WHERE customer_id IN (SELECT customer_id FROM ph GROUP BY customer_id HAVING count(*) = 1)
),
pr0 AS (SELECT DISTINCT * FROM insurance_product),
prod AS (
  SELECT *, CASE WHEN premi_dasar IS NULL THEN 'Unknown' WHEN premi_dasar < 500000 THEN 'Low'
    WHEN premi_dasar < 2000000 THEN 'Medium' ELSE 'High' END AS kategori_premi
  FROM pr0 WHERE product_id IN (SELECT product_id FROM pr0 GROUP BY product_id HAVING count(*) = 1)
),
em0 AS (SELECT DISTINCT * FROM employee),
emp AS (SELECT * FROM em0 WHERE employee_id IN (SELECT employee_id FROM em0 GROUP BY employee_id HAVING count(*) = 1)),
mp0 AS (SELECT DISTINCT * FROM marketing_program),
prog AS (SELECT * FROM mp0 WHERE program_id IN (SELECT program_id FROM mp0 GROUP BY program_id HAVING count(*) = 1)),
po0 AS (SELECT DISTINCT * FROM insurance_policy),
pol AS (
  SELECT p.*, p.customer_id IN (SELECT customer_id FROM cust) AS has_customer_key,
    p.product_id IN (SELECT product_id FROM prod) AS has_product_key
  FROM po0 p WHERE policy_id IN (SELECT policy_id FROM po0 GROUP BY policy_id HAVING count(*) = 1)
),
reg_in AS (
  SELECT p.*, h.referral_flag FROM (SELECT DISTINCT ON (policy_id) * FROM insurance_policy ORDER BY policy_id) p
  JOIN (SELECT customer_id, bool_or(referral_code IS NOT NULL) AS referral_flag FROM policyholder GROUP BY customer_id) h
  USING (customer_id)
),
reg AS (
  SELECT r.* FROM reg_in r
  WHERE r.customer_id IN (SELECT customer_id FROM cust) AND r.product_id IN (SELECT product_id FROM prod)
    AND r.policy_id IN (SELECT policy_id FROM pol) AND r.tanggal_mulai IS NOT NULL
),
clm_in AS (SELECT DISTINCT * FROM claim),
clm AS (
  SELECT c.*, p.product_id AS policy_product_id, p.has_product_key FROM clm_in c JOIN pol p ON c.policy_id = p.policy_id
  WHERE p.has_customer_key AND c.claim_date IS NOT NULL
),
sal_in AS (SELECT DISTINCT ON (activity_id) * FROM sales_activity ORDER BY activity_id),
sal AS (
  SELECT s.* FROM sal_in s
  WHERE s.employee_id IN (SELECT employee_id FROM emp) AND s.customer_id IN (SELECT customer_id FROM cust)
    AND s.product_id IN (SELECT product_id FROM prod) AND s.activity_date IS NOT NULL
),
inv_in AS (SELECT * FROM investment),
inv AS (
  SELECT i.*, CAST(DATE '2025-07-09' - i.investment_date AS INTEGER) AS days_since_investment,
    CASE WHEN DATE '2025-07-09' - i.investment_date >= 365 THEN 'Jatuh Tempo' ELSE 'Aktif' END AS investment_status
  FROM inv_in i JOIN pol p ON i.policy_id = p.policy_id WHERE p.has_customer_key AND i.investment_date IS NOT NULL
),
cs_in AS (SELECT DISTINCT ON (service_id) * FROM service_interaction ORDER BY service_id),
cs AS (
  SELECT s.*, NULLIF(s.complaint_category, '') AS category,
    CAST((CAST(s.resolution_time AS DATE) - CAST(s.interaction_date AS DATE)) * 24 AS INTEGER) AS resolution_time_hours
  FROM cs_in s
  WHERE s.customer_id IN (SELECT customer_id FROM cust) AND s.employee_id IN (SELECT employee_id FROM emp)
    AND s.interaction_date IS NOT NULL
)
, a AS (
  SELECT 'fact_registration' AS fact_table, 1 AS o,
    count(*) AS rows_in,
    count(*) FILTER (WHERE customer_id NOT IN (SELECT customer_id FROM cust) OR customer_id IS NULL) AS m1,
    count(*) FILTER (WHERE product_id IS NULL OR product_id NOT IN (SELECT product_id FROM prod)) AS m2,
    count(*) FILTER (WHERE policy_id NOT IN (SELECT policy_id FROM pol)) AS m3,
    count(*) FILTER (WHERE tanggal_mulai IS NULL) AS m4,
    (SELECT count(*) FROM reg) AS rows_kept
  FROM reg_in
  UNION ALL
  SELECT 'fact_claim', 2, count(*),
    count(*) FILTER (WHERE policy_id IS NULL OR policy_id NOT IN (SELECT policy_id FROM pol)),
    count(*) FILTER (WHERE policy_id IS NULL OR policy_id NOT IN (SELECT policy_id FROM pol WHERE has_customer_key)),
    count(*) FILTER (WHERE claim_date IS NULL), NULL, (SELECT count(*) FROM clm)
  FROM clm_in
  UNION ALL
  SELECT 'fact_sales_activity', 3, count(*),
    count(*) FILTER (WHERE employee_id IS NULL OR employee_id NOT IN (SELECT employee_id FROM emp)),
    count(*) FILTER (WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM cust)),
    count(*) FILTER (WHERE product_id IS NULL OR product_id NOT IN (SELECT product_id FROM prod)),
    count(*) FILTER (WHERE activity_date IS NULL), (SELECT count(*) FROM sal)
  FROM sal_in
  UNION ALL
  SELECT 'fact_investment', 4, count(*),
    count(*) FILTER (WHERE policy_id IS NULL OR policy_id NOT IN (SELECT policy_id FROM pol)),
    count(*) FILTER (WHERE policy_id IS NULL OR policy_id NOT IN (SELECT policy_id FROM pol WHERE has_customer_key)),
    count(*) FILTER (WHERE investment_date IS NULL), NULL, (SELECT count(*) FROM inv)
  FROM inv_in
  UNION ALL
  SELECT 'fact_customer_service', 5, count(*),
    count(*) FILTER (WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM cust)),
    count(*) FILTER (WHERE employee_id IS NULL OR employee_id NOT IN (SELECT employee_id FROM emp)),
    count(*) FILTER (WHERE interaction_date IS NULL), NULL, (SELECT count(*) FROM cs)
  FROM cs_in
)
SELECT fact_table, key_column, rows_in, missing, rows_kept FROM (
  SELECT fact_table, rows_in, rows_kept,
    CASE fact_table WHEN 'fact_registration' THEN ['customer_key', 'product_key', 'policy_key', 'time_key']
      WHEN 'fact_claim' THEN ['policy_key', 'customer_key', 'time_key_submitted']
      WHEN 'fact_sales_activity' THEN ['employee_key', 'customer_key', 'product_key', 'time_key']
      WHEN 'fact_investment' THEN ['policy_key', 'customer_key', 'time_key_investment']
      ELSE ['customer_key', 'employee_key', 'time_key_interaction'] END AS keys,
    [m1, m2, m3, m4] AS missing_counts
  FROM a
), UNNEST(range(1, len(keys) + 1)) AS u(i)
CROSS JOIN LATERAL (SELECT keys[i] AS key_column, missing_counts[i] AS missing)
