WITH weekly AS (
    SELECT clinic_key, modality_key, (date - DATE '2024-03-11') // 7 AS week, sum(revenue) AS earned
    FROM {service_lines}
    WHERE jo_serial IS NOT NULL AND date BETWEEN DATE '2024-03-11' AND DATE '2025-03-09'
    GROUP BY ALL
), dense AS (
    SELECT *, coalesce(earned, 0) AS y
    FROM (SELECT DISTINCT clinic_key, modality_key, unnest(range(52)) AS week FROM weekly)
    LEFT JOIN weekly USING (clinic_key, modality_key, week)
)
SELECT
    clinic_key, modality_key, count(earned) AS active_weeks,
    regr_slope(y, week) AS slope, regr_intercept(y, week) AS intercept,
    CASE WHEN min(y) < max(y) THEN regr_r2(y, week) END AS r_squared
FROM dense
GROUP BY ALL
