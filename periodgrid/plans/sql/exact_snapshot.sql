SELECT
    g.date,
    coalesce(k.year, 0) AS year, coalesce(k.month, 0) AS month, coalesce(k.day, 0) AS day,
    k.day_name, k.month_name, coalesce(k.week_number, 0) AS week_number,
    k.financial_year, coalesce(k.financial_week, 0) AS financial_week,
    coalesce(k.mtd, 0) AS mtd, coalesce(k.fytd, 0) AS fytd,
    g.* EXCLUDE (date),
    if(NOT isnan(b.budget_exams_amount), b.budget_exams_amount, 0) AS budget_exams,
    coalesce(b.budget_revenue_amount, 0) AS budget_revenue,
    coalesce(a.exams, 0) AS exams, coalesce(a.revenue, 0) AS revenue,
    coalesce(p.exams_prior, 0) AS exams_prior, coalesce(p.revenue_prior, 0) AS revenue_prior,
    h.public_holiday
FROM {snapshot_grid} g
LEFT JOIN calendar k ON k.date_value IS NOT DISTINCT FROM g.date
LEFT JOIN {dated_holidays} h ON h.date IS NOT DISTINCT FROM g.date
LEFT JOIN budget b ON (b.date, b.clinic, b.modality) IS NOT DISTINCT FROM (g.date, g.clinic, g.modality)
LEFT JOIN {current_fact} a
    ON (a.date, a.clinic_key, a.modality_key) IS NOT DISTINCT FROM (g.date, g.clinic_key, g.modality_key)
LEFT JOIN {aligned_prior_fact} p
    ON (p.date, p.clinic_key, p.modality_key) IS NOT DISTINCT FROM (g.date, g.clinic_key, g.modality_key)
