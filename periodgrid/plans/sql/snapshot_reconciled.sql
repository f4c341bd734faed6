WITH lines AS {service_lines}, services AS (
    SELECT clinic_key, unnest((SELECT list_distinct(list(sl_key)) FROM modalities)) AS modality_key
    FROM (SELECT DISTINCT sl_key AS clinic_key FROM clinics WHERE sl_key IS NOT NULL)
), cells AS (
    SELECT CAST(unnest(generate_series(DATE '2024-03-02', DATE '2025-06-30', INTERVAL 1 DAY)) AS DATE) AS date, *
    FROM services
), planned AS (
    SELECT date, clinic_key, modality_key, sum(budget_exams) AS exams, sum(budget_revenue) AS revenue
    FROM {service_budget} GROUP BY ALL
), actual AS (
    SELECT date, clinic_key, modality_key, sum(exams) AS exams, sum(revenue) AS revenue FROM lines GROUP BY ALL
), earlier AS (
    SELECT
        CAST(lines.date + INTERVAL 1 YEAR AS DATE) AS date, clinic_key, modality_key,
        sum(exams) AS exams, sum(revenue) AS revenue
    FROM lines GROUP BY ALL
)
SELECT
    date, clinic_key, modality_key,
    coalesce(planned.exams, 0) AS budget_exams, coalesce(planned.revenue, 0) AS budget_revenue,
    CAST(coalesce(actual.exams, 0) AS BIGINT) AS exams, coalesce(actual.revenue, 0) AS revenue,
    CAST(coalesce(earlier.exams, 0) AS BIGINT) AS exams_prior, coalesce(earlier.revenue, 0) AS revenue_prior
FROM cells
LEFT JOIN planned USING (date, clinic_key, modality_key)
LEFT JOIN actual USING (date, clinic_key, modality_key)
LEFT JOIN earlier USING (date, clinic_key, modality_key)
