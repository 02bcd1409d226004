-- Repeated keys, exact repeated rows and conflicting keys per raw table.
SELECT 'policyholder' AS table_name, 'customer_id' AS key_columns, sum(n) AS rows, count(*) AS distinct_keys,
  count(*) FILTER (WHERE n > 1) AS repeated_keys, sum(n) - sum(v) AS exact_repeat_rows, count(*) FILTER (WHERE v >= 2) AS conflicting_keys
FROM (SELECT customer_id, sum(c) AS n, count(*) AS v FROM (SELECT *, count(*) AS c FROM policyholder GROUP BY ALL) GROUP BY customer_id)
UNION ALL
SELECT 'policyholder_update' AS table_name, 'customer_id' AS key_columns, sum(n) AS rows, count(*) AS distinct_keys,
  count(*) FILTER (WHERE n > 1) AS repeated_keys, sum(n) - sum(v) AS exact_repeat_rows, count(*) FILTER (WHERE v >= 2) AS conflicting_keys
FROM (SELECT customer_id, sum(c) AS n, count(*) AS v FROM (SELECT *, count(*) AS c FROM policyholder_update GROUP BY ALL) GROUP BY customer_id)
UNION ALL
SELECT 'insurance_product' AS table_name, 'product_id' AS key_columns, sum(n) AS rows, count(*) AS distinct_keys,
  count(*) FILTER (WHERE n > 1) AS repeated_keys, sum(n) - sum(v) AS exact_repeat_rows, count(*) FILTER (WHERE v >= 2) AS conflicting_keys
FROM (SELECT product_id, sum(c) AS n, count(*) AS v FROM (SELECT *, count(*) AS c FROM insurance_product GROUP BY ALL) GROUP BY product_id)
UNION ALL
SELECT 'employee' AS table_name, 'employee_id' AS key_columns, sum(n) AS rows, count(*) AS distinct_keys,
  count(*) FILTER (WHERE n > 1) AS repeated_keys, sum(n) - sum(v) AS exact_repeat_rows, count(*) FILTER (WHERE v >= 2) AS conflicting_keys
FROM (SELECT employee_id, sum(c) AS n, count(*) AS v FROM (SELECT *, count(*) AS c FROM employee GROUP BY ALL) GROUP BY employee_id)
UNION ALL
SELECT 'marketing_program' AS table_name, 'program_id' AS key_columns, sum(n) AS rows, count(*) AS distinct_keys,
  count(*) FILTER (WHERE n > 1) AS repeated_keys, sum(n) - sum(v) AS exact_repeat_rows, count(*) FILTER (WHERE v >= 2) AS conflicting_keys
FROM (SELECT program_id, sum(c) AS n, count(*) AS v FROM (SELECT *, count(*) AS c FROM marketing_program GROUP BY ALL) GROUP BY program_id)
UNION ALL
SELECT 'insurance_policy' AS table_name, 'policy_id' AS key_columns, sum(n) AS rows, count(*) AS distinct_keys,
  count(*) FILTER (WHERE n > 1) AS repeated_keys, sum(n) - sum(v) AS exact_repeat_rows, count(*) FILTER (WHERE v >= 2) AS conflicting_keys
FROM (SELECT policy_id, sum(c) AS n, count(*) AS v FROM (SELECT *, count(*) AS c FROM insurance_policy GROUP BY ALL) GROUP BY policy_id)
UNION ALL
SELECT 'claim' AS table_name, 'claim_id' AS key_columns, sum(n) AS rows, count(*) AS distinct_keys,
  count(*) FILTER (WHERE n > 1) AS repeated_keys, sum(n) - sum(v) AS exact_repeat_rows, count(*) FILTER (WHERE v >= 2) AS conflicting_keys
FROM (SELECT claim_id, sum(c) AS n, count(*) AS v FROM (SELECT *, count(*) AS c FROM claim GROUP BY ALL) GROUP BY claim_id)
UNION ALL
SELECT 'sales_activity' AS table_name, 'activity_id' AS key_columns, sum(n) AS rows, count(*) AS distinct_keys,
  count(*) FILTER (WHERE n > 1) AS repeated_keys, sum(n) - sum(v) AS exact_repeat_rows, count(*) FILTER (WHERE v >= 2) AS conflicting_keys
FROM (SELECT activity_id, sum(c) AS n, count(*) AS v FROM (SELECT *, count(*) AS c FROM sales_activity GROUP BY ALL) GROUP BY activity_id)
UNION ALL
SELECT 'investment' AS table_name, 'investment_id' AS key_columns, sum(n) AS rows, count(*) AS distinct_keys,
  count(*) FILTER (WHERE n > 1) AS repeated_keys, sum(n) - sum(v) AS exact_repeat_rows, count(*) FILTER (WHERE v >= 2) AS conflicting_keys
FROM (SELECT investment_id, sum(c) AS n, count(*) AS v FROM (SELECT *, count(*) AS c FROM investment GROUP BY ALL) GROUP BY investment_id)
UNION ALL
SELECT 'investment_return' AS table_name, 'return_id' AS key_columns, sum(n) AS rows, count(*) AS distinct_keys,
  count(*) FILTER (WHERE n > 1) AS repeated_keys, sum(n) - sum(v) AS exact_repeat_rows, count(*) FILTER (WHERE v >= 2) AS conflicting_keys
FROM (SELECT return_id, sum(c) AS n, count(*) AS v FROM (SELECT *, count(*) AS c FROM investment_return GROUP BY ALL) GROUP BY return_id)
UNION ALL
SELECT 'service_interaction' AS table_name, 'service_id' AS key_columns, sum(n) AS rows, count(*) AS distinct_keys,
  count(*) FILTER (WHERE n > 1) AS repeated_keys, sum(n) - sum(v) AS exact_repeat_rows, count(*) FILTER (WHERE v >= 2) AS conflicting_keys
FROM (SELECT service_id, sum(c) AS n, count(*) AS v FROM (SELECT *, count(*) AS c FROM service_interaction GROUP BY ALL) GROUP BY service_id)
