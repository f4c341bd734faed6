WITH worked AS (
    SELECT month, clinic_key, modality_key, sum(exams) AS done FROM {service_lines} GROUP BY ALL
), planned AS (
    SELECT month, clinic_key, modality_key, sum(budget_revenue) AS plan FROM {service_budget} GROUP BY ALL
)
SELECT
    month, clinic_key, modality_key,
    CASE
        WHEN done > 0 AND plan IS NULL THEN 'no_budget'
        WHEN plan > 0 AND coalesce(done, 0) <= 0 THEN 'no_activity'
    END AS gap,
    CAST(coalesce(done, 0) AS BIGINT) AS exams, coalesce(plan, 0) AS budget_revenue
FROM worked
FULL JOIN planned USING (month, clinic_key, modality_key)
WHERE gap IS NOT NULL AND month < DATE '2025-03-01' AND month IN (SELECT date_trunc('month', date) FROM budget)
