WITH monthly AS (
    SELECT month, modality_key, clinic_key, sum(revenue) AS revenue
    FROM {service_lines} WHERE jo_serial IS NOT NULL GROUP BY ALL
), ranked AS (
    SELECT
        *,
        rank() OVER (league ORDER BY revenue DESC) AS revenue_rank,
        CASE
            WHEN sum(revenue) OVER league > 0 THEN CAST(revenue AS DOUBLE) / sum(revenue) OVER league
        END AS revenue_share
    FROM monthly
    WINDOW league AS (PARTITION BY month, modality_key)
)
SELECT r.*, p.revenue_rank AS previous_rank
FROM ranked r
LEFT JOIN ranked p
    ON p.month = r.month - INTERVAL 1 MONTH AND p.modality_key = r.modality_key AND p.clinic_key = r.clinic_key
