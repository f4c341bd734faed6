WITH marked AS (
    SELECT
        clinic_key, ce_start,
        ce_start > lag(ce_start) OVER (PARTITION BY clinic_key ORDER BY ce_start) + INTERVAL 120 MINUTE AS opens
    FROM {placed_cases}
    WHERE ce_start IS NOT NULL AND clinic_key IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY clinic_key ORDER BY ce_start) AS number FROM marked
)
SELECT clinic_key, min(ce_start) AS first_start, max(ce_start) AS last_start, count(*) AS case_count
FROM numbered
GROUP BY clinic_key, number
