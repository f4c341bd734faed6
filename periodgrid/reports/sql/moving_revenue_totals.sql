WITH daily AS (
    SELECT date, clinic_key, modality_key, sum(revenue) AS revenue
    FROM {service_lines} WHERE jo_serial IS NOT NULL GROUP BY ALL
)
SELECT
    *,
    sum(revenue) OVER (service RANGE INTERVAL 6 DAY PRECEDING) AS revenue_7,
    sum(revenue) OVER (service RANGE INTERVAL 27 DAY PRECEDING) AS revenue_28,
    sum(revenue) OVER (service RANGE INTERVAL 364 DAY PRECEDING) AS revenue_365
FROM daily
WINDOW service AS (PARTITION BY clinic_key, modality_key ORDER BY date)
