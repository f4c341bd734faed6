-- The star schema's rows without their ids, which depend on the history of loads.
WITH totals AS (
    SELECT date, clinic_key, modality_key, CAST(sum(exams) AS BIGINT) AS exams, sum(revenue) AS revenue
    FROM {placed_lines} GROUP BY ALL
)
SELECT
    date, clinic_key, modality_key,
    (SELECT min(clinic_short) FROM clinics WHERE upper(trim(sl_key, ' ')) = clinic_key) AS clinic,
    (SELECT min(modality_short) FROM modalities WHERE upper(trim(sl_key, ' ')) = modality_key) AS modality,
    exams, revenue
FROM totals
