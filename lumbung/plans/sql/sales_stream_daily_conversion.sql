-- Distinct activities, sales and conversion per activity date and employee, in one batch.
SELECT activity_date, employee_id, count(*) AS activities, count(*) FILTER (WHERE resulted_in_sale) AS sales,
  count(*) FILTER (WHERE resulted_in_sale) * 100.0 / count(*) AS conversion_rate
FROM (SELECT DISTINCT ON (activity_id) * FROM sales_activity ORDER BY activity_id)
GROUP BY ALL
