WITH worked AS (
    SELECT DISTINCT date, clinic_key, modality_key FROM {service_lines} WHERE cx_serial IS NOT NULL
), judged AS (
    SELECT
        CAST(date_trunc('month', jo_posted) AS DATE) AS posted_month,
        CASE
            WHEN at_serial IS NULL THEN 'no_transaction'
            WHEN ce_serial IS NULL THEN 'no_case'
            WHEN ex_serial IS NULL THEN 'no_exam'
            WHEN c.date IS NULL THEN 'no_date'
            WHEN c.date <= DATE '2024-03-01' THEN 'before_window'
            WHEN ce_site IS NULL OR ex_type IS NULL THEN 'null_key'
            WHEN w.date IS NULL THEN 'no_volume'
            WHEN NOT EXISTS (FROM clinics WHERE sl_key = c.clinic_key) THEN 'unknown_clinic'
            WHEN NOT EXISTS (FROM modalities WHERE sl_key = e.modality_key) THEN 'unknown_modality'
            ELSE 'reported'
        END AS outcome,
        jo_amount
    FROM account_journal
    LEFT JOIN account_transact ON at_serial = jo_at_serial
    LEFT JOIN {placed_cases} c ON c.ce_serial = at_source_key
    LEFT JOIN {typed_exams} e ON e.ex_serial = jo_ref_key
    LEFT JOIN worked w ON w.date = c.date AND w.clinic_key = c.clinic_key AND w.modality_key = e.modality_key
)
SELECT posted_month, outcome, count(*) AS line_count, coalesce(sum(jo_amount), 0) AS amount
FROM judged
GROUP BY ALL
