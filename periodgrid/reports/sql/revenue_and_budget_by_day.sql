SELECT date, clinic_key, modality_key, sum(revenue) AS revenue, sum(budget_revenue) AS budget_revenue
FROM (
    SELECT date, clinic_key, modality_key, revenue, 0 AS budget_revenue FROM {service_lines} WHERE jo_serial IS NOT NULL
    UNION ALL
    SELECT date, clinic_key, modality_key, 0, budget_revenue FROM {service_budget}
)
GROUP BY ALL
