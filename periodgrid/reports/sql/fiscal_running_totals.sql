WITH daily AS (
    FROM {revenue_and_budget_by_day} WHERE date <= DATE '2025-03-15'
), years AS (
    SELECT DISTINCT clinic_key, modality_key, make_date(year(date - INTERVAL 6 MONTH), 7, 1) AS start FROM daily
), days AS (
    SELECT *, CAST(unnest(range(start, start + INTERVAL 1 YEAR, INTERVAL 1 DAY)) AS DATE) AS date FROM years
)
SELECT
    date, clinic_key, modality_key, coalesce(daily.revenue, 0) AS revenue,
    coalesce(sum(daily.revenue) OVER in_month, 0) AS revenue_mtd,
    coalesce(sum(daily.revenue) OVER in_year, 0) AS revenue_fytd,
    coalesce(sum(budget_revenue) OVER in_month, 0) AS budget_mtd,
    coalesce(sum(budget_revenue) OVER in_year, 0) AS budget_fytd
FROM days
LEFT JOIN daily USING (date, clinic_key, modality_key)
WHERE date <= DATE '2025-03-15'
WINDOW
    in_year AS (PARTITION BY clinic_key, modality_key, start ORDER BY date),
    in_month AS (PARTITION BY clinic_key, modality_key, last_day(date) ORDER BY date)
