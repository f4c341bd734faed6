SELECT month, date, clinic_key, modality_key, CAST(sum(exams) AS BIGINT) AS exams, sum(revenue) AS revenue
FROM {service_lines}
GROUP BY ALL
