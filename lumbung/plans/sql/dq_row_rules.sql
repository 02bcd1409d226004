-- Distinct raw rows breaking each row rule; NULL outcomes are no violation.
SELECT 'service_interaction' AS table_name, 'rating_only_when_closed' AS rule, count(*) FILTER (WHERE satisfaction_rating IS NOT NULL AND status <> 'Closed') AS violations FROM (SELECT DISTINCT * FROM service_interaction)
UNION ALL
SELECT 'service_interaction' AS table_name, 'rating_in_range' AS rule, count(*) FILTER (WHERE satisfaction_rating < 1 OR satisfaction_rating > 5) AS violations FROM (SELECT DISTINCT * FROM service_interaction)
UNION ALL
SELECT 'service_interaction' AS table_name, 'resolution_only_when_closed' AS rule, count(*) FILTER (WHERE resolution_time IS NOT NULL AND status <> 'Closed') AS violations FROM (SELECT DISTINCT * FROM service_interaction)
UNION ALL
SELECT 'service_interaction' AS table_name, 'resolution_after_interaction' AS rule, count(*) FILTER (WHERE resolution_time < interaction_date) AS violations FROM (SELECT DISTINCT * FROM service_interaction)
UNION ALL
SELECT 'service_interaction' AS table_name, 'category_only_for_complaints' AS rule, count(*) FILTER (WHERE length(complaint_category) > 0 AND interaction_type <> 'Keluhan') AS violations FROM (SELECT DISTINCT * FROM service_interaction)
UNION ALL
SELECT 'service_interaction' AS table_name, 'id_max_20' AS rule, count(*) FILTER (WHERE length(service_id) > 20) AS violations FROM (SELECT DISTINCT * FROM service_interaction)
UNION ALL
SELECT 'sales_activity' AS table_name, 'sale_only_when_completed' AS rule, count(*) FILTER (WHERE resulted_in_sale AND status <> 'Completed') AS violations FROM (SELECT DISTINCT * FROM sales_activity)
UNION ALL
SELECT 'sales_activity' AS table_name, 'id_max_20' AS rule, count(*) FILTER (WHERE length(activity_id) > 20) AS violations FROM (SELECT DISTINCT * FROM sales_activity)
UNION ALL
SELECT 'claim' AS table_name, 'decision_matches_status' AS rule, count(*) FILTER (WHERE (decision_date IS NOT NULL) <> (status <> 'Submitted')) AS violations FROM (SELECT DISTINCT * FROM claim)
UNION ALL
SELECT 'claim' AS table_name, 'approved_amount_matches_status' AS rule, count(*) FILTER (WHERE (approved_amount IS NOT NULL) <> (status IN ('Approved', 'Paid'))) AS violations FROM (SELECT DISTINCT * FROM claim)
UNION ALL
SELECT 'claim' AS table_name, 'rejection_reason_matches_status' AS rule, count(*) FILTER (WHERE (rejection_reason IS NOT NULL) <> (status = 'Rejected')) AS violations FROM (SELECT DISTINCT * FROM claim)
UNION ALL
SELECT 'claim' AS table_name, 'id_max_20' AS rule, count(*) FILTER (WHERE length(claim_id) > 20) AS violations FROM (SELECT DISTINCT * FROM claim)
UNION ALL
SELECT 'marketing_program' AS table_name, 'end_not_before_start' AS rule, count(*) FILTER (WHERE end_date < start_date) AS violations FROM (SELECT DISTINCT * FROM marketing_program)
UNION ALL
SELECT 'insurance_policy' AS table_name, 'id_max_20' AS rule, count(*) FILTER (WHERE length(policy_id) > 20) AS violations FROM (SELECT DISTINCT * FROM insurance_policy)
UNION ALL
SELECT 'investment' AS table_name, 'id_max_20' AS rule, count(*) FILTER (WHERE length(investment_id) > 20) AS violations FROM (SELECT DISTINCT * FROM investment)
