SELECT * REPLACE (coalesce(budget_exams, 0) AS budget_exams, coalesce(budget_revenue, 0) AS budget_revenue)
FROM {budget_without_nan}
