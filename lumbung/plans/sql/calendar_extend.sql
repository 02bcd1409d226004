WITH src AS (
  SELECT tanggal_mulai AS d FROM insurance_policy UNION ALL SELECT claim_date FROM claim
  UNION ALL SELECT decision_date FROM claim UNION ALL SELECT activity_date FROM sales_activity
  UNION ALL SELECT investment_date FROM investment
  UNION ALL SELECT CAST(interaction_date AS DATE) FROM service_interaction
  UNION ALL SELECT CAST(resolution_time AS DATE) FROM service_interaction
),
b AS (SELECT make_date(least(2020, year(min(d))), 1, 1) AS lo, make_date(greatest(2030, year(max(d))), 12, 31) AS hi FROM src),
days AS (
  SELECT CAST(x AS DATE) AS d FROM range(DATE '1900-01-01', DATE '2200-01-01', INTERVAL 1 DAY) AS r(x)
  WHERE CAST(x AS DATE) BETWEEN (SELECT lo FROM b) AND (SELECT hi FROM b)
)
SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS time_key, d AS date_actual,
  CAST(isodow(d) - 1 AS INTEGER) AS day_of_week, dayname(d) AS day_name, CAST(day(d) AS INTEGER) AS day_of_month,
  CAST(dayofyear(d) AS INTEGER) AS day_of_year, CAST(weekofyear(d) AS INTEGER) AS week_of_year,
  CAST(month(d) AS INTEGER) AS month_actual, monthname(d) AS month_name, CAST(quarter(d) AS INTEGER) AS quarter_actual,
  CAST(year(d) AS INTEGER) AS year_actual, isodow(d) >= 6 AS is_weekend, FALSE AS is_holiday,
  CAST(NULL AS VARCHAR) AS holiday_name, CAST(year(d) AS INTEGER) AS fiscal_year
FROM days
