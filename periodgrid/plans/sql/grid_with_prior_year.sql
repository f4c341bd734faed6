SELECT g.*, exams_prior, revenue_prior
FROM {snapshot_grid} g
LEFT JOIN {aligned_prior_fact} p
    ON (p.date, p.clinic_key, p.modality_key) IS NOT DISTINCT FROM (g.date, g.clinic_key, g.modality_key)
