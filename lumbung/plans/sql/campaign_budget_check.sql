-- Programme length, period validity and budget per 30 days.
SELECT program_id, CAST(end_date - start_date AS INTEGER) AS duration_days, end_date >= start_date AS valid_period,
  CASE WHEN end_date - start_date > 0 THEN CAST(budget AS DOUBLE) * 30 / (end_date - start_date) END AS budget_per_30_days
FROM marketing_program
