WITH posted AS (
    SELECT date, clinic_key, modality_key, CAST(recorded_at AS DATE) - date AS lag, revenue
    FROM {service_lines}
    WHERE jo_serial IS NOT NULL AND recorded_at < '2025-03-16'
), history AS (
    SELECT modality_key, lag, sum(revenue) AS amount FROM posted WHERE date <= DATE '2024-11-15' GROUP BY ALL
), recent AS (
    SELECT date, clinic_key, modality_key, sum(revenue) AS revenue
    FROM posted WHERE date BETWEEN DATE '2025-01-15' AND DATE '2025-03-15' GROUP BY ALL
), compared AS (
    SELECT recent.*, sum(amount) FILTER (lag <= DATE '2025-03-15' - date) AS by_then, sum(amount) AS in_the_end
    FROM recent LEFT JOIN history USING (modality_key) GROUP BY ALL
)
SELECT
    date, clinic_key, modality_key, revenue,
    CASE WHEN by_then > 0 AND in_the_end > 0 THEN CAST(by_then AS DOUBLE) / in_the_end END AS completion,
    revenue / completion AS expected_revenue
FROM compared
