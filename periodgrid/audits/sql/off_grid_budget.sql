WITH judged AS (
    SELECT
        *,
        CASE
            WHEN date IS NULL THEN 'no_date'
            WHEN NOT EXISTS (FROM clinics WHERE clinic_short = clinic) THEN 'unknown_clinic'
            WHEN NOT EXISTS (FROM modalities WHERE modality_short = modality) THEN 'unknown_modality'
            WHEN NOT EXISTS (FROM calendar WHERE date_value = date) THEN 'outside_calendar'
        END AS reason,
        EXISTS (FROM clinics WHERE upper(trim(clinic_short, ' ')) = upper(trim(clinic, ' ')))
            AND EXISTS (FROM modalities WHERE upper(trim(modality_short, ' ')) = upper(trim(modality, ' '))) AS tidy
    FROM budget
)
SELECT
    clinic, modality, reason, count(*) AS row_count, coalesce(sum(budget_revenue_amount), 0) AS budget_revenue,
    tidy AND reason IN ('unknown_clinic', 'unknown_modality') AS fixable
FROM judged
WHERE reason IS NOT NULL
GROUP BY ALL
