WITH runs AS (
    SELECT
        date, clinic_key, modality_key,
        sum(revenue) FILTER (date > DATE '2024-02-01' AND recorded_at < '2025-02-23') AS old_revenue,
        sum(revenue) FILTER (date > DATE '2024-03-01' AND recorded_at < '2025-03-02') AS new_revenue
    FROM {service_lines}
    WHERE jo_serial IS NOT NULL
    GROUP BY ALL
)
SELECT
    date, clinic_key, modality_key,
    CASE WHEN old_revenue IS NULL THEN 'insert' WHEN new_revenue IS NULL THEN 'delete' ELSE 'update' END AS change_kind,
    old_revenue, new_revenue
FROM runs
WHERE old_revenue IS DISTINCT FROM new_revenue
