SELECT
    date, clinic_key, modality_key,
    CAST(sum(exams) AS BIGINT) AS exams, sum(revenue) AS revenue,
    count(cx_serial) AS procedure_count, count(jo_serial) AS line_count
FROM {placed_lines}
WHERE date > DATE '2024-03-01'
GROUP BY ALL
