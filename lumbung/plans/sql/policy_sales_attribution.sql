-- Each policy with the last completed contact of its customer in the 90 days before its start.
WITH policy AS (SELECT DISTINCT policy_id, customer_id, premium, tanggal_mulai FROM insurance_policy),
contact AS (
  SELECT DISTINCT activity_id, customer_id, employee_id, program_id, activity_date FROM sales_activity WHERE status = 'Completed'
)
SELECT p.policy_id, p.customer_id, p.premium, c.activity_id, c.employee_id, c.program_id,
  p.tanggal_mulai - c.activity_date AS days_before
FROM policy p LEFT JOIN contact c
  ON c.customer_id = p.customer_id AND p.tanggal_mulai - c.activity_date BETWEEN 0 AND 90
QUALIFY row_number() OVER (PARTITION BY p.policy_id ORDER BY c.activity_date DESC NULLS LAST, c.activity_id DESC) = 1
