WITH figures AS (
    SELECT date, clinic_key, modality_key, exams, 0 AS planned FROM {service_lines} WHERE cx_serial IS NOT NULL
    UNION ALL
    SELECT date, clinic_key, modality_key, 0, budget_exams FROM {service_budget}
)
SELECT
    date - CAST(dayofweek(date) AS INTEGER) AS week_start, clinic_key, modality_key,
    CAST(sum(exams) AS BIGINT) AS booked_exams, sum(planned) AS budget_exams,
    CASE WHEN sum(planned) > 0 THEN sum(exams) / sum(planned) END AS fill
FROM figures
WHERE date BETWEEN DATE '2025-03-16' AND DATE '2025-06-14'
GROUP BY ALL
