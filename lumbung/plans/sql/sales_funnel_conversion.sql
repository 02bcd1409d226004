-- Each stage's day is the earliest one not before the day of the stage before it.
WITH done AS (SELECT DISTINCT * FROM sales_activity WHERE status = 'Completed'),
one AS (
    SELECT customer_id, activity_date AS d1, program_id FROM done WHERE activity_type = 'Initial Contact'
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY activity_date, activity_id) = 1
),
two AS (
    SELECT o.customer_id, min(a.activity_date) AS d2 FROM one o JOIN done a USING (customer_id)
    WHERE a.activity_type = 'Product Presentation' AND a.activity_date >= d1 GROUP BY 1
),
three AS (
    SELECT o.customer_id, min(a.activity_date) AS d3 FROM two o JOIN done a USING (customer_id)
    WHERE a.activity_type IN ('Follow-up Call', 'Client Meeting') AND a.activity_date >= d2 GROUP BY 1
),
four AS (
    SELECT o.customer_id, min(a.activity_date) AS d4 FROM three o JOIN done a USING (customer_id)
    WHERE a.activity_type = 'Contract Signing' AND a.activity_date >= d3 GROUP BY 1
),
stages AS (
    SELECT program_id, d1, unnest([1, 2, 3, 4]) AS stage, unnest([d1, d2, d3, d4]) AS reached
    FROM one LEFT JOIN two USING (customer_id) LEFT JOIN three USING (customer_id) LEFT JOIN four USING (customer_id)
)
SELECT program_id, stage, count(reached) AS customers, 100.0 * count(reached)::DOUBLE / count(*) AS conversion_rate,
       avg(date_diff('day', d1, reached)) AS avg_days
FROM stages GROUP BY program_id, stage
