WITH posted AS (
    SELECT month, clinic_key, CAST(recorded_at AS DATE) AS day, sum(revenue) AS amount
    FROM {clinic_lines} WHERE jo_serial IS NOT NULL GROUP BY ALL
), offered AS (
    SELECT *, CAST(unnest(generate_series(DATE '2024-07-06', DATE '2025-03-15', INTERVAL 7 DAY)) AS DATE) AS run_date
    FROM posted
), seen AS (
    SELECT run_date, month, clinic_key, sum(amount) AS revenue FROM offered WHERE day <= run_date GROUP BY ALL
)
SELECT *, revenue - lag(revenue, 1, 0) OVER (PARTITION BY month, clinic_key ORDER BY run_date) AS movement FROM seen
