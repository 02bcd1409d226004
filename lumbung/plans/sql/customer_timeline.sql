-- Every customer's events in one numbered order.
WITH owner AS (SELECT DISTINCT policy_id, customer_id FROM insurance_policy),
events AS (
  SELECT customer_id, tanggal_mulai::DATE AS event_date, 'policy' AS event_type, policy_id AS event_id FROM insurance_policy
  UNION SELECT customer_id, claim_date, 'claim', claim_id FROM claim JOIN owner USING (policy_id)
  UNION SELECT customer_id, activity_date, 'sales', activity_id FROM sales_activity
  UNION SELECT customer_id, investment_date, 'investment', investment_id FROM investment JOIN owner USING (policy_id)
  UNION SELECT customer_id, interaction_date::DATE, 'service', service_id FROM service_interaction
)
SELECT customer_id, row_number() OVER w AS event_number, event_date, event_type, event_id,
  event_date - lag(event_date) OVER w AS days_since_previous
FROM events WINDOW w AS (PARTITION BY customer_id ORDER BY event_date, event_type, event_id)
