SELECT 'budget' AS input, * REPLACE (CAST(budget_revenue AS DOUBLE) AS budget_revenue) FROM {budget_without_nan}
UNION ALL BY NAME
SELECT 'current' AS input, * REPLACE (CAST(revenue AS DOUBLE) AS revenue) FROM {current_fact}
UNION ALL BY NAME
SELECT 'calendar' AS input, date_value AS date, year, month, day, week_number, financial_week, mtd, fytd FROM calendar
