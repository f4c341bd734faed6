WITH monthly AS (
    SELECT month, clinic_key, sum(exams) AS exams, sum(revenue) AS amount FROM {clinic_lines} GROUP BY ALL
), judged AS (
    SELECT
        m.month, m.amount,
        count(*) FILTER (h.exams > 0) = 13 AS comparable,
        max(h.amount) FILTER (h.month = m.month - INTERVAL 1 YEAR) AS year_ago
    FROM monthly m
    JOIN monthly h ON h.clinic_key = m.clinic_key AND h.month BETWEEN m.month - INTERVAL 1 YEAR AND m.month
    GROUP BY m.month, m.clinic_key, m.amount
), months AS (
    SELECT CAST(unnest(range(DATE '2024-01-01', DATE '2025-03-01', INTERVAL 1 MONTH)) AS DATE) AS month
)
SELECT
    month, count(*) FILTER (comparable) AS comparable_clinics,
    sum(if(comparable, amount, 0)) AS revenue, sum(if(comparable, year_ago, 0)) AS revenue_prior,
    CASE WHEN revenue_prior > 0 THEN CAST(revenue AS DOUBLE) / revenue_prior END AS growth_ratio,
    sum(if(NOT comparable, amount, 0)) AS other_revenue
FROM months
LEFT JOIN judged USING (month)
GROUP BY month
