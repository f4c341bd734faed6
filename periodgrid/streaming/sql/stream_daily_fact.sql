SELECT
    date, clinic_key, modality_key,
    CAST(sum(exams) AS BIGINT) AS exams, sum(revenue) AS revenue, max(recorded_at) AS last_update
FROM {service_lines}
WHERE date > DATE '2024-03-01'
GROUP BY ALL
