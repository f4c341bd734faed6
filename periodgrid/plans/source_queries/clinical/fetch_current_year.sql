-- The daily fact of the period that is reported.
SELECT ce_start, ce_site, ex_type, exams, revenue
FROM {daily_fact}
WHERE ce_start BETWEEN DATE(:current_first) AND DATE(:current_last)
