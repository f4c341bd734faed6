WITH seen AS (
    SELECT *, CASE WHEN recorded_at IS NOT NULL THEN greatest(
        month, CAST(date_trunc('month', recorded_at) - to_months(CAST(day(recorded_at) <= 5 AS INTEGER)) AS DATE)
    ) END AS period
    FROM {service_lines}
    WHERE jo_serial IS NOT NULL AND (recorded_at IS NULL OR recorded_at < '2025-03-16')
)
SELECT
    period, clinic_key, modality_key,
    sum(CASE WHEN date < period THEN 0 ELSE revenue END) AS own_revenue,
    sum(CASE WHEN date < period THEN revenue ELSE 0 END) AS adjustments,
    sum(revenue) AS revenue,
    CASE
        WHEN period < '2025-01-01' THEN DATE '2025-01-15' WHEN period < '2025-03-01' THEN DATE '2025-03-15'
    END AS closed_by
FROM seen
GROUP BY period, clinic_key, modality_key
