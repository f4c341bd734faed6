WITH daily AS (
    SELECT date, clinic_key, modality_key, sum(exams) AS exams, sum(revenue) AS revenue
    FROM {service_lines} GROUP BY ALL
), earlier AS (
    SELECT * REPLACE (date + 364 AS date) FROM daily
), holidays AS {holiday_dates}
SELECT
    date, clinic_key, modality_key, date - 364 AS prior_date,
    CAST(coalesce(daily.exams, 0) AS BIGINT) AS exams, coalesce(daily.revenue, 0) AS revenue,
    CAST(coalesce(earlier.exams, 0) AS BIGINT) AS exams_prior, coalesce(earlier.revenue, 0) AS revenue_prior,
    (date IN (FROM holidays)) <> (date - 364 IN (FROM holidays)) AS holiday_mismatch
FROM daily
FULL JOIN earlier USING (date, clinic_key, modality_key)
WHERE date BETWEEN DATE '2024-03-02' AND DATE '2025-03-15'
