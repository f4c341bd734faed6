WITH holidays AS {holiday_dates}, base AS (
    SELECT DATE '2024-03-11' + CAST(range AS INTEGER) AS date FROM range(364) EXCEPT FROM holidays
), lines AS (
    FROM {service_lines} JOIN base USING (date)
), totals AS (
    SELECT
        clinic_key, modality_key, sum(exams) AS exams, CAST(sum(revenue) AS DOUBLE) AS revenue,
        (SELECT min(clinic_short) FROM clinics WHERE sl_key = clinic_key) AS clinic,
        (SELECT min(modality_short) FROM modalities WHERE sl_key = modality_key) AS modality
    FROM lines GROUP BY clinic_key, modality_key
), services AS (
    FROM totals WHERE exams > 0 AND revenue > 0 AND clinic IS NOT NULL AND modality IS NOT NULL
), dense AS (
    SELECT date, clinic_key, modality_key, coalesce(sum(lines.exams), 0) AS exams
    FROM (SELECT clinic_key, modality_key, unnest((SELECT list(date) FROM base)) AS date FROM services)
    LEFT JOIN lines USING (date, clinic_key, modality_key)
    GROUP BY ALL
), weekdays AS (
    SELECT clinic_key, modality_key, isodow(date) AS weekday, avg(exams) AS usual FROM dense GROUP BY ALL
), months AS (
    SELECT month(date) AS month, avg(exams) / (SELECT avg(exams) FROM dense) AS factor FROM dense GROUP BY 1
)
SELECT
    date, clinic_key, modality_key, clinic, modality,
    CASE WHEN is_holiday THEN 0 ELSE coalesce(usual, 0) * coalesce(factor, 1) * 1.03 END AS budget_exams,
    budget_exams * revenue / exams * 1.04 AS budget_revenue
FROM (
    SELECT *, isodow(date) AS weekday, month(date) AS month, date IN (FROM holidays) AS is_holiday
    FROM (SELECT *, DATE '2025-07-01' + CAST(unnest(range(365)) AS INTEGER) AS date FROM services)
)
LEFT JOIN weekdays USING (clinic_key, modality_key, weekday)
LEFT JOIN months USING (month)
