SELECT * RENAME (exams_prior AS exams, revenue_prior AS revenue), count(*) OVER cell - 1 AS discarded
FROM {prior_fact}
WINDOW cell AS (PARTITION BY date, clinic_key, modality_key)
QUALIFY row_number() OVER (cell ORDER BY exams_prior NULLS LAST, revenue_prior NULLS LAST) = 1
