-- Every investment valued anew at every month-end.
WITH held AS (SELECT DISTINCT * FROM investment),
months AS (
    SELECT last_day(m)::DATE AS month_end
    FROM (SELECT unnest(generate_series(date_trunc('month', min(investment_date)), DATE '2025-07-09', INTERVAL 1 MONTH)) AS m FROM held)
    WHERE last_day(m) <= DATE '2025-07-09'
),
valued AS (
    SELECT month_end, h.investment_type, h.amount, h.units_purchased * coalesce(
        (SELECT arg_max(r.current_nav, (r.return_date, r.return_id)) FROM investment_return r
         WHERE r.investment_id = h.investment_id AND r.return_date <= m.month_end), h.initial_nav) AS value
    FROM months m JOIN held h ON h.investment_date <= m.month_end
),
summed AS (
    SELECT month_end, investment_type, count(*) AS investments, sum(amount)::DECIMAL(25, 2) AS invested_amount,
           round(sum(value), 2)::DECIMAL(25, 2) AS market_value
    FROM valued GROUP BY 1, 2
)
SELECT *, market_value::DOUBLE / nullif(sum(market_value) OVER (PARTITION BY month_end), 0)::DOUBLE AS share FROM summed
