SELECT
    month(date) AS month, day(date) AS day,
    date AS ce_start, clinic_key AS ce_site, modality_key AS ex_type, exams, revenue
FROM {current_fact}
