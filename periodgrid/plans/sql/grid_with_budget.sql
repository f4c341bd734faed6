SELECT g.*, budget_exams, budget_revenue
FROM {snapshot_grid} g
LEFT JOIN {renamed_budget} b ON (b.date, b.clinic, b.modality) IS NOT DISTINCT FROM (g.date, g.clinic, g.modality)
