-- Units rounded to 4 decimals (halves away from zero, in integer arithmetic) and risk by fund type.
WITH i AS (
  SELECT *,
    CASE WHEN initial_nav IS NULL OR initial_nav = 0 THEN NULL ELSE
      CAST(sign(amount * initial_nav) *
        ((abs(CAST(amount * 100 AS HUGEINT)) * 20000 + abs(CAST(initial_nav * 100 AS HUGEINT))) // (2 * abs(CAST(initial_nav * 100 AS HUGEINT))))
      AS DECIMAL(38,0)) * CAST(0.0001 AS DECIMAL(5,4)) END AS u,
    CASE investment_type WHEN 'Money Market Fund' THEN 'Low' WHEN 'Fixed Income Fund' THEN 'Low-Medium'
      WHEN 'Balanced Fund' THEN 'Medium' WHEN 'Equity Fund' THEN 'High' WHEN 'Sharia Fund' THEN 'Medium' END AS expected_risk_level
  FROM investment
)
SELECT investment_id, CAST(u AS DECIMAL(15,4)) AS expected_units, units_purchased = CAST(u AS DECIMAL(15,4)) AS units_ok,
  expected_risk_level, CASE WHEN expected_risk_level IS NOT NULL THEN risk_level = expected_risk_level END AS risk_ok
FROM i
