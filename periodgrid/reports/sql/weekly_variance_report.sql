WITH weeks AS (
    SELECT DISTINCT date_value, financial_year, financial_week
    FROM calendar
    WHERE financial_year IS NOT NULL AND financial_week IS NOT NULL
), lines AS {service_lines}, figures AS (
    SELECT weeks.*, clinic_key, modality_key, exams, revenue FROM weeks JOIN lines ON date = date_value
    UNION ALL BY NAME
    SELECT weeks.*, clinic_key, modality_key, budget_exams, budget_revenue
    FROM weeks JOIN {service_budget} ON date = date_value
    UNION ALL BY NAME
    SELECT weeks.*, clinic_key, modality_key, exams AS exams_prior, revenue AS revenue_prior
    FROM weeks JOIN lines ON date = date_value - INTERVAL 1 YEAR AND day(date) = day(date_value)
)
SELECT
    financial_year, financial_week, clinic_key, modality_key,
    CAST(coalesce(sum(exams), 0) AS BIGINT) AS exams, coalesce(sum(revenue), 0) AS revenue,
    coalesce(sum(budget_exams), 0) AS budget_exams, coalesce(sum(budget_revenue), 0) AS budget_revenue,
    CAST(coalesce(sum(exams_prior), 0) AS BIGINT) AS exams_prior, coalesce(sum(revenue_prior), 0) AS revenue_prior,
    coalesce(sum(revenue), 0) - coalesce(sum(budget_revenue), 0) AS revenue_variance
FROM figures
GROUP BY 1, 2, 3, 4
