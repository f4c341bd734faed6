WITH working AS (
    SELECT day
    FROM range(DATE '2025-03-01', DATE '2025-04-01', INTERVAL 1 DAY) march(day)
    WHERE isodow(day) <= 5 AND day NOT IN (FROM {holiday_dates})
), earned AS (
    SELECT clinic_key, sum(revenue) AS amount
    FROM {clinic_lines}
    WHERE jo_serial IS NOT NULL AND date BETWEEN DATE '2025-03-01' AND DATE '2025-03-15'
    GROUP BY ALL
), planned AS (
    SELECT clinic_key, sum(budget_revenue) AS amount FROM {clinic_budget} WHERE month = DATE '2025-03-01' GROUP BY ALL
), projection AS (
    SELECT
        clinic_key, coalesce(earned.amount, 0) AS revenue_mtd, coalesce(planned.amount, 0) AS budget_revenue,
        revenue_mtd * (
            SELECT count(*) / nullif(count(*) FILTER (day <= DATE '2025-03-15'), 0) FROM working
        ) AS projected
    FROM earned
    FULL JOIN planned USING (clinic_key)
)
SELECT *, CASE WHEN budget_revenue > 0 THEN projected / budget_revenue END AS projected_ratio FROM projection
