WITH monthly AS (
    SELECT
        date_trunc('month', date) AS month, clinic, modality,
        CAST(sum(budget_revenue_amount) * 100 AS BIGINT) AS cents
    FROM budget
    WHERE clinic IS NOT NULL AND modality IS NOT NULL AND budget_revenue_amount IS NOT NULL
    GROUP BY ALL
), days AS (
    SELECT *, CAST(unnest(range(month, month + INTERVAL 1 MONTH, INTERVAL 1 DAY)) AS DATE) AS date FROM monthly
), working AS (
    SELECT *, count(*) OVER total AS n, row_number() OVER (total ORDER BY date) AS nth
    FROM days
    WHERE isodow(date) <= 5 AND date NOT IN (FROM {holiday_dates})
    WINDOW total AS (PARTITION BY month, clinic, modality)
)
SELECT date, clinic, modality, sign(cents) * ((abs(cents) + n - nth) // n) * 0.01 AS budget_revenue FROM working
