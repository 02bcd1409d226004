-- 30-day return periods (at most five) due up to 2025-07-09.
SELECT investment_id, CAST(k AS INTEGER) AS period, CAST(investment_date + CAST(30 * k AS INTEGER) AS DATE) AS return_date
FROM investment CROSS JOIN range(1, 6) AS r(k)
WHERE investment_date + CAST(30 * k AS INTEGER) <= DATE '2025-07-09'
