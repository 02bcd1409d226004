-- Distinct interactions and complaints per channel and hour, as one batch aggregation.
SELECT channel, date_trunc('hour', interaction_date) AS window_start, count(*) AS interactions,
  count(*) FILTER (WHERE interaction_type = 'Keluhan') AS complaints
FROM (SELECT DISTINCT ON (service_id) * FROM service_interaction ORDER BY service_id)
GROUP BY ALL
