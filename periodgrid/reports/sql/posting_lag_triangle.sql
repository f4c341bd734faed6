WITH posted AS (
    SELECT
        month AS service_month, modality_key,
        greatest(date_diff('month', month, CAST(recorded_at AS DATE)), 0) AS lag_months, sum(revenue) AS revenue
    FROM {placed_lines}
    WHERE jo_serial IS NOT NULL AND recorded_at IS NOT NULL AND modality_key IS NOT NULL
    GROUP BY ALL
), lags AS (
    SELECT service_month, modality_key, unnest(generate_series(0, max(lag_months))) AS lag_months
    FROM posted GROUP BY service_month, modality_key
)
SELECT
    lags.*, coalesce(revenue, 0) AS amount,
    sum(amount) OVER (PARTITION BY service_month, modality_key ORDER BY lag_months) AS cumulative
FROM lags
LEFT JOIN posted USING (service_month, modality_key, lag_months)
