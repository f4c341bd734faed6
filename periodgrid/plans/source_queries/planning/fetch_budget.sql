-- The plan per day, clinic name and modality name. The planning system puts a dot in its amount names.
SELECT
    date,
    clinic,
    modality,
    budget_exams_amount AS `budget_exams.amount`,
    budget_revenue_amount AS `budget_revenue.amount`
FROM {budget}
