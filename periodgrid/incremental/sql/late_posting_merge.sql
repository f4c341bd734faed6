SELECT
    date, clinic_key, modality_key, CAST(sum(exams) AS BIGINT) AS exams, sum(revenue) AS revenue,
    max(CASE WHEN recorded_at >= '2025-03-08' THEN 2 WHEN recorded_at >= '2025-03-01' THEN 1 ELSE 0 END) AS last_batch
FROM {service_lines}
GROUP BY ALL
