-- One row per policyholder with policies, premium, claims and service contacts.
WITH pol AS (SELECT DISTINCT ON (policy_id) policy_id, customer_id, premium FROM insurance_policy ORDER BY policy_id),
pp AS (SELECT customer_id, count(*) AS policies, sum(premium) AS total_premium FROM pol GROUP BY customer_id),
cl AS (
  SELECT customer_id, count(*) AS claims, sum(amount) AS total_claim_amount FROM (
    SELECT pol.customer_id, c.claim_id, max(c.claim_amount) AS amount
    FROM claim c JOIN pol USING (policy_id) GROUP BY pol.customer_id, c.claim_id
  ) GROUP BY customer_id
),
sv AS (
  SELECT customer_id, count(*) AS interactions, count(*) FILTER (WHERE k) AS complaints FROM (
    SELECT customer_id, service_id, bool_or(interaction_type = 'Keluhan') AS k
    FROM service_interaction GROUP BY customer_id, service_id
  ) GROUP BY customer_id
)
SELECT m.customer_id, COALESCE(policies, 0) AS policies, total_premium, COALESCE(claims, 0) AS claims,
  total_claim_amount, COALESCE(interactions, 0) AS interactions, COALESCE(complaints, 0) AS complaints
FROM (SELECT DISTINCT customer_id FROM policyholder) m
LEFT JOIN pp USING (customer_id) LEFT JOIN cl USING (customer_id) LEFT JOIN sv USING (customer_id)
