WITH openings AS (
    SELECT *
    FROM {parsed_revisions}
    WHERE status = 'ok' AND submitted IS NOT NULL
    WINDOW cell AS (PARTITION BY date, clinic, modality ORDER BY revision_id)
    QUALIFY budget_exams IS DISTINCT FROM lag(budget_exams) OVER cell
        OR budget_revenue IS DISTINCT FROM lag(budget_revenue) OVER cell
)
SELECT
    date, clinic, modality, row_number() OVER cell AS version_number, revision_id, budget_exams, budget_revenue,
    submitted AS valid_from, lead(submitted) OVER cell AS valid_to
FROM openings
WINDOW cell AS (PARTITION BY date, clinic, modality ORDER BY revision_id)
