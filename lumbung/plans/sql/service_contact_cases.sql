-- A contact more than seven days after the one before it opens a case.
WITH once AS (
    SELECT DISTINCT service_id, customer_id, interaction_date, channel, status FROM service_interaction
),
marked AS (
    SELECT *, coalesce(interaction_date > lag(interaction_date) OVER w + INTERVAL 168 HOUR, true) AS opens
    FROM once WINDOW w AS (PARTITION BY customer_id ORDER BY interaction_date, service_id)
),
numbered AS (
    SELECT *, count_if(opens) OVER (PARTITION BY customer_id ORDER BY interaction_date, service_id) AS n FROM marked
)
SELECT customer_id, min(interaction_date) AS case_start, max(interaction_date) AS case_end, count(*) AS contacts,
       count(DISTINCT channel) AS channels, bool_or(status = 'Escalated') AS escalated,
       last(status ORDER BY interaction_date, service_id) AS final_status,
       count(*) = 1 AND last(status ORDER BY interaction_date, service_id) = 'Closed' AS resolved_first_contact
FROM numbered GROUP BY customer_id, n
