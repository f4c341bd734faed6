SELECT
    revision_id, r.date AS typed,
    CASE
        WHEN r.date NOT LIKE '0000%' AND regexp_full_match(
            r.date, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?)?'
        ) THEN TRY_CAST(r.date[:10] AS DATE)
    END AS date
FROM budget_revisions r
