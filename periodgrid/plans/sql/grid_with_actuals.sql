SELECT g.*, exams, revenue
FROM {snapshot_grid} g
LEFT JOIN {current_fact} a
    ON (a.date, a.clinic_key, a.modality_key) IS NOT DISTINCT FROM (g.date, g.clinic_key, g.modality_key)
