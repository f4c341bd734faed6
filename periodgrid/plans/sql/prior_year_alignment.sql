-- The anchor is 2025 or absent, so 29 February is always dropped.
SELECT
    CAST(f.date + INTERVAL 1 YEAR AS DATE) AS date, clinic_key, modality_key,
    exams AS exams_prior, revenue AS revenue_prior,
    count(*) OVER cell - 1 AS discarded
FROM {fact_history} f
WHERE year(f.date) = 2024 AND f.date <> DATE '2024-02-29'
WINDOW cell AS (PARTITION BY f.date, clinic_key, modality_key)
QUALIFY row_number() OVER (cell ORDER BY exams NULLS LAST, revenue NULLS LAST) = 1
