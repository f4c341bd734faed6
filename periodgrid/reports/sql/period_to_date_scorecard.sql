WITH days AS (
    SELECT 'MTD' AS period_name, date_value FROM calendar WHERE mtd = 1
    UNION
    SELECT 'FYTD', date_value FROM calendar WHERE fytd = 1
), lines AS (
    FROM {service_lines} WHERE jo_serial IS NOT NULL
), figures AS (
    SELECT period_name, clinic_key, modality_key, revenue FROM days JOIN lines ON date = date_value
    UNION ALL BY NAME
    SELECT period_name, clinic_key, modality_key, budget_revenue FROM days JOIN {service_budget} ON date = date_value
    UNION ALL BY NAME
    SELECT period_name, clinic_key, modality_key, revenue AS revenue_prior
    FROM days JOIN lines ON date = date_value - INTERVAL 1 YEAR AND day(date) = day(date_value)
), totals AS (
    SELECT period_name, clinic_key, modality_key, sum(ifnull(revenue, 0)) AS revenue,
        sum(ifnull(budget_revenue, 0)) AS budget_revenue, sum(ifnull(revenue_prior, 0)) AS revenue_prior
    FROM figures
    GROUP BY ALL
)
SELECT
    *,
    CASE WHEN budget_revenue > 0 THEN CAST(revenue AS DOUBLE) / budget_revenue END AS budget_ratio,
    CASE WHEN revenue_prior > 0 THEN CAST(revenue AS DOUBLE) / revenue_prior END AS prior_ratio
FROM totals
