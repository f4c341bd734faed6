WITH stripped AS (
    SELECT revision_id, submitted, trim(COLUMNS(* EXCLUDE (revision_id, submitted)), ' ') FROM budget_revisions
), typed AS (
    SELECT
        revision_id, submitted,
        CASE
            WHEN regexp_full_match(date, '\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}') AND date NOT LIKE '%0000%'
            THEN CAST(try_strptime(date, ['%Y-%m-%d', '%d/%m/%Y']) AS DATE)
        END AS date,
        nullif(clinic, '') AS clinic,
        nullif(modality, '') AS modality,
        TRY_CAST(regexp_extract(budget_exams_amount, '^-?\d{1,12}(\.\d\d?)?$') AS DOUBLE) AS budget_exams,
        TRY_CAST(regexp_extract(budget_revenue_amount, '^-?\d{1,12}(\.\d\d?)?$') AS DECIMAL(18, 2)) AS budget_revenue
    FROM stripped
)
SELECT
    *,
    CASE
        WHEN date IS NULL THEN 'bad_date'
        WHEN clinic IS NULL THEN 'bad_clinic'
        WHEN modality IS NULL THEN 'bad_modality'
        WHEN budget_exams IS NULL THEN 'bad_exams'
        WHEN budget_revenue IS NULL THEN 'bad_revenue'
        ELSE 'ok'
    END AS status,
    count(*) AS deliveries
FROM typed
GROUP BY ALL
