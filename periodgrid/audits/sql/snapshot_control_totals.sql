WITH reported AS (
    SELECT
        CAST(date_trunc('month', date) AS DATE) AS month, clinic_key,
        count(*) AS n, sum(exams) AS exams, sum(revenue) AS revenue
    FROM {exact_snapshot}
    WHERE date IS NOT NULL AND clinic_key IS NOT NULL
    GROUP BY 1, 2
), recorded AS (
    SELECT month, clinic_key, sum(exams) AS exams, sum(revenue) AS revenue
    FROM {clinic_lines}
    WHERE date > DATE '2024-03-01'
    GROUP BY ALL
)
SELECT
    month, clinic_key, coalesce(n, 0) AS snapshot_rows,
    CAST(coalesce(reported.exams, 0) AS BIGINT) AS snapshot_exams,
    CAST(coalesce(recorded.exams, 0) AS BIGINT) AS source_exams,
    coalesce(reported.revenue, 0) AS snapshot_revenue,
    coalesce(recorded.revenue, 0) AS source_revenue,
    snapshot_exams = source_exams AND snapshot_revenue = source_revenue AS agrees
FROM reported
FULL JOIN recorded USING (month, clinic_key)
