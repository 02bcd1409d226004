-- Orphan references between raw tables (NULL children are never orphans).
SELECT 'insurance_policy.customer_id' AS child, 'policyholder.customer_id' AS parent, count(*) AS child_rows,
  count(*) FILTER (WHERE customer_id NOT IN (SELECT customer_id FROM policyholder WHERE customer_id IS NOT NULL)) AS orphan_rows,
  count(DISTINCT customer_id) FILTER (WHERE customer_id NOT IN (SELECT customer_id FROM policyholder WHERE customer_id IS NOT NULL)) AS orphan_values
FROM insurance_policy WHERE customer_id IS NOT NULL
UNION ALL
SELECT 'sales_activity.customer_id' AS child, 'policyholder.customer_id' AS parent, count(*) AS child_rows,
  count(*) FILTER (WHERE customer_id NOT IN (SELECT customer_id FROM policyholder WHERE customer_id IS NOT NULL)) AS orphan_rows,
  count(DISTINCT customer_id) FILTER (WHERE customer_id NOT IN (SELECT customer_id FROM policyholder WHERE customer_id IS NOT NULL)) AS orphan_values
FROM sales_activity WHERE customer_id IS NOT NULL
UNION ALL
SELECT 'service_interaction.customer_id' AS child, 'policyholder.customer_id' AS parent, count(*) AS child_rows,
  count(*) FILTER (WHERE customer_id NOT IN (SELECT customer_id FROM policyholder WHERE customer_id IS NOT NULL)) AS orphan_rows,
  count(DISTINCT customer_id) FILTER (WHERE customer_id NOT IN (SELECT customer_id FROM policyholder WHERE customer_id IS NOT NULL)) AS orphan_values
FROM service_interaction WHERE customer_id IS NOT NULL
UNION ALL
SELECT 'insurance_policy.product_id' AS child, 'insurance_product.product_id' AS parent, count(*) AS child_rows,
  count(*) FILTER (WHERE product_id NOT IN (SELECT product_id FROM insurance_product WHERE product_id IS NOT NULL)) AS orphan_rows,
  count(DISTINCT product_id) FILTER (WHERE product_id NOT IN (SELECT product_id FROM insurance_product WHERE product_id IS NOT NULL)) AS orphan_values
FROM insurance_policy WHERE product_id IS NOT NULL
UNION ALL
SELECT 'sales_activity.product_id' AS child, 'insurance_product.product_id' AS parent, count(*) AS child_rows,
  count(*) FILTER (WHERE product_id NOT IN (SELECT product_id FROM insurance_product WHERE product_id IS NOT NULL)) AS orphan_rows,
  count(DISTINCT product_id) FILTER (WHERE product_id NOT IN (SELECT product_id FROM insurance_product WHERE product_id IS NOT NULL)) AS orphan_values
FROM sales_activity WHERE product_id IS NOT NULL
UNION ALL
SELECT 'sales_activity.employee_id' AS child, 'employee.employee_id' AS parent, count(*) AS child_rows,
  count(*) FILTER (WHERE employee_id NOT IN (SELECT employee_id FROM employee WHERE employee_id IS NOT NULL)) AS orphan_rows,
  count(DISTINCT employee_id) FILTER (WHERE employee_id NOT IN (SELECT employee_id FROM employee WHERE employee_id IS NOT NULL)) AS orphan_values
FROM sales_activity WHERE employee_id IS NOT NULL
UNION ALL
SELECT 'service_interaction.employee_id' AS child, 'employee.employee_id' AS parent, count(*) AS child_rows,
  count(*) FILTER (WHERE employee_id NOT IN (SELECT employee_id FROM employee WHERE employee_id IS NOT NULL)) AS orphan_rows,
  count(DISTINCT employee_id) FILTER (WHERE employee_id NOT IN (SELECT employee_id FROM employee WHERE employee_id IS NOT NULL)) AS orphan_values
FROM service_interaction WHERE employee_id IS NOT NULL
UNION ALL
SELECT 'sales_activity.program_id' AS child, 'marketing_program.program_id' AS parent, count(*) AS child_rows,
  count(*) FILTER (WHERE program_id NOT IN (SELECT program_id FROM marketing_program WHERE program_id IS NOT NULL)) AS orphan_rows,
  count(DISTINCT program_id) FILTER (WHERE program_id NOT IN (SELECT program_id FROM marketing_program WHERE program_id IS NOT NULL)) AS orphan_values
FROM sales_activity WHERE program_id IS NOT NULL
UNION ALL
SELECT 'claim.policy_id' AS child, 'insurance_policy.policy_id' AS parent, count(*) AS child_rows,
  count(*) FILTER (WHERE policy_id NOT IN (SELECT policy_id FROM insurance_policy WHERE policy_id IS NOT NULL)) AS orphan_rows,
  count(DISTINCT policy_id) FILTER (WHERE policy_id NOT IN (SELECT policy_id FROM insurance_policy WHERE policy_id IS NOT NULL)) AS orphan_values
FROM claim WHERE policy_id IS NOT NULL
UNION ALL
SELECT 'investment.policy_id' AS child, 'insurance_policy.policy_id' AS parent, count(*) AS child_rows,
  count(*) FILTER (WHERE policy_id NOT IN (SELECT policy_id FROM insurance_policy WHERE policy_id IS NOT NULL)) AS orphan_rows,
  count(DISTINCT policy_id) FILTER (WHERE policy_id NOT IN (SELECT policy_id FROM insurance_policy WHERE policy_id IS NOT NULL)) AS orphan_values
FROM investment WHERE policy_id IS NOT NULL
UNION ALL
SELECT 'service_interaction.policy_id' AS child, 'insurance_policy.policy_id' AS parent, count(*) AS child_rows,
  count(*) FILTER (WHERE policy_id NOT IN (SELECT policy_id FROM insurance_policy WHERE policy_id IS NOT NULL)) AS orphan_rows,
  count(DISTINCT policy_id) FILTER (WHERE policy_id NOT IN (SELECT policy_id FROM insurance_policy WHERE policy_id IS NOT NULL)) AS orphan_values
FROM service_interaction WHERE policy_id IS NOT NULL
UNION ALL
SELECT 'investment_return.investment_id' AS child, 'investment.investment_id' AS parent, count(*) AS child_rows,
  count(*) FILTER (WHERE investment_id NOT IN (SELECT investment_id FROM investment WHERE investment_id IS NOT NULL)) AS orphan_rows,
  count(DISTINCT investment_id) FILTER (WHERE investment_id NOT IN (SELECT investment_id FROM investment WHERE investment_id IS NOT NULL)) AS orphan_values
FROM investment_return WHERE investment_id IS NOT NULL
