WITH revised AS (
    SELECT date, clinic, modality, budget_exams, budget_revenue, revision_id
    FROM {parsed_revisions}
    WHERE status = 'ok'
    QUALIFY revision_id = max(revision_id) OVER (PARTITION BY date, clinic, modality)
)
SELECT * FROM revised
UNION ALL
SELECT
    date, clinic, modality,
    sum(if(NOT isnan(budget_exams_amount), budget_exams_amount, 0)), coalesce(sum(budget_revenue_amount), 0), NULL
FROM budget
ANTI JOIN revised USING (date, clinic, modality)
WHERE date IS NOT NULL AND clinic IS NOT NULL AND modality IS NOT NULL
GROUP BY date, clinic, modality
