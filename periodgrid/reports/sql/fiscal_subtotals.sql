SELECT
    financial_year, month, clinic_key, modality_key,
    CAST(sum(exams) AS BIGINT) AS exams, sum(revenue) AS revenue, count(DISTINCT ce_serial) AS case_count
FROM {service_lines}
GROUP BY financial_year, CUBE (month, clinic_key, modality_key)
