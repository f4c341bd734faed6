-- Dated budget rows, once for each distinct code of their clinic name.
SELECT
    b.date,
    CAST(date_trunc('month', b.date) AS DATE) AS month,
    c.sl_key AS clinic_key,
    b.modality,
    if(NOT isnan(b.budget_exams_amount), b.budget_exams_amount, 0) AS budget_exams,
    coalesce(b.budget_revenue_amount, 0) AS budget_revenue
FROM budget b
JOIN (SELECT DISTINCT sl_key, clinic_short FROM clinics) c ON c.clinic_short = b.clinic
WHERE b.date IS NOT NULL AND c.sl_key IS NOT NULL
