SELECT CAST(p.date + INTERVAL 1 YEAR AS DATE) AS date, clinic_key, modality_key, exams_prior, revenue_prior
FROM {prior_after_leap_rule} p
QUALIFY 1 = row_number() OVER (
    PARTITION BY p.date + INTERVAL 1 YEAR, clinic_key, modality_key
    ORDER BY p.date, exams_prior NULLS LAST, revenue_prior NULLS LAST
)
