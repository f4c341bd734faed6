WITH merged AS (
    SELECT
        CAST(date_trunc('month', date) AS DATE) AS month, clinic, modality,
        count(revision_id) AS revised_days, sum(budget_revenue) AS revised
    FROM {budget_revision_upsert}
    GROUP BY ALL
), original AS (
    SELECT CAST(date_trunc('month', date) AS DATE) AS month, clinic, modality, sum(budget_revenue_amount) AS amount
    FROM budget
    GROUP BY ALL
)
SELECT month, clinic, modality, revised_days, coalesce(amount, 0) AS planned, revised, revised - planned AS change
FROM merged
LEFT JOIN original USING (month, clinic, modality)
WHERE revised_days > 0
