-- The daily fact over all dates.
WITH totals AS {spelling_totals}
SELECT date, clinic_key, modality_key, done.exams, billed.revenue
FROM (FROM totals WHERE has_volume) done
LEFT JOIN (FROM totals WHERE has_revenue) billed USING (date, clinic_key, modality_key)
