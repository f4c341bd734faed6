WITH weekly AS (
    SELECT clinic_key, (date - DATE '2024-03-11') // 7 AS week, sum(exams) AS exams
    FROM {clinic_lines}
    WHERE cx_serial IS NOT NULL AND date BETWEEN DATE '2024-03-11' AND DATE '2025-03-09'
    GROUP BY ALL
), splits AS (
    SELECT clinic_key, k, sum(if(week < k, exams, 0)) AS early, sum(if(week >= k, exams, 0)) AS late
    FROM (SELECT *, CAST(unnest(generate_series(8, 44)) AS INTEGER) AS k FROM weekly)
    GROUP BY ALL
)
SELECT
    clinic_key, DATE '2024-03-11' + 7 * k AS shift_week, early / k AS mean_before, late / (52 - k) AS mean_after,
    k * (52 - k) / 52 * (mean_before - mean_after) ** 2 AS score
FROM splits
QUALIFY 1 = row_number() OVER (
    PARTITION BY clinic_key ORDER BY (early * (52 - k) - late * k) ** 2 / (k * (52 - k)) DESC, k
)
