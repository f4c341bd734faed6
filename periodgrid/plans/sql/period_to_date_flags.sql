WITH reset AS (
    SELECT
        *,
        CASE WHEN date_value BETWEEN DATE '2025-02-01' AND DATE '2025-02-10' THEN 1 ELSE 0 END AS in_month,
        CASE WHEN date_value BETWEEN DATE '2024-07-01' AND DATE '2025-02-10' THEN 1 ELSE 0 END AS in_year
    FROM calendar
)
SELECT
    date_value AS date, in_month AS mtd, in_year AS fytd,
    reset.mtd IS DISTINCT FROM in_month OR reset.fytd IS DISTINCT FROM in_year AS changed
FROM reset
