-- Compounded unit price per stored return row, from the period rates, with mismatch flags.
WITH r AS (
  SELECT r.*, i.initial_nav, i.units_purchased
  FROM (SELECT DISTINCT ON (return_id) * FROM investment_return ORDER BY return_id) r
  JOIN investment i USING (investment_id)
),
s AS (
  SELECT *,
    CAST(row_number() OVER w AS INTEGER) AS period,
    CAST(initial_nav AS DOUBLE) * product(1.0 + CAST(return_percentage AS DOUBLE) / 100) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS nav
  FROM r WINDOW w AS (PARTITION BY investment_id ORDER BY return_date, return_id)
),
t AS (
  SELECT *, COALESCE(lag(nav) OVER (PARTITION BY investment_id ORDER BY return_date, return_id), CAST(initial_nav AS DOUBLE)) AS prev_nav FROM s
),
e AS (
  SELECT return_id, investment_id, period,
    CAST(round(nav, 2) AS DECIMAL(12,2)) AS expected_current_nav,
    CAST(round((nav - prev_nav) * CAST(units_purchased AS DOUBLE), 2) AS DECIMAL(15,2)) AS expected_return_amount,
    CAST(round((nav / CAST(initial_nav AS DOUBLE) - 1) * 100, 2) AS DECIMAL(7,2)) AS expected_ytd_return,
    current_nav, return_amount, ytd_return
  FROM t
)
SELECT return_id, investment_id, period, expected_current_nav, expected_return_amount, expected_ytd_return,
  COALESCE(abs(current_nav - expected_current_nav) <= 0.01 AND abs(return_amount - expected_return_amount) <= 0.01
    AND abs(ytd_return - expected_ytd_return) <= 0.01, FALSE) AS matches
FROM e
