WITH active AS (
    SELECT date, clinic_key, modality_key
    FROM {service_lines} WHERE date <= DATE '2025-03-15' GROUP BY ALL HAVING sum(exams) > 0
), spells AS (
    SELECT
        clinic_key, modality_key, date + 1 AS first_date,
        lead(date - 1, 1, DATE '2025-03-15') OVER (PARTITION BY clinic_key, modality_key ORDER BY date) AS last_date
    FROM active
)
SELECT
    s.*, last_date - first_date + 1 AS day_count, last_date = DATE '2025-03-15' AS ongoing,
    coalesce(sum(b.budget_revenue), 0) AS budget_revenue
FROM spells s
LEFT JOIN {service_budget} b
    ON b.clinic_key = s.clinic_key AND b.modality_key = s.modality_key AND b.date BETWEEN first_date AND last_date
WHERE day_count >= 7
GROUP BY ALL
