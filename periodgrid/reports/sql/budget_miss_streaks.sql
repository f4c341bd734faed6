WITH missed AS (
    SELECT
        clinic_key, modality_key, CAST(date_trunc('week', date) AS DATE) AS week,
        sum(budget_revenue) - sum(revenue) AS gap
    FROM {revenue_and_budget_by_day}
    WHERE date <= DATE '2025-03-09'
    GROUP BY ALL
    HAVING sum(budget_revenue) > 0 AND gap > 0
), starts AS (
    SELECT clinic_key, modality_key, week, week AS first_week
    FROM missed
    QUALIFY lag(week) OVER (PARTITION BY clinic_key, modality_key ORDER BY week) IS DISTINCT FROM week - 7
)
SELECT clinic_key, modality_key, first_week, max(week) AS last_week, count(*) AS week_count, sum(gap) AS shortfall
FROM missed
ASOF JOIN starts USING (clinic_key, modality_key, week)
GROUP BY ALL
HAVING week_count >= 3
