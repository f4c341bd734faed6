-- The daily fact of the period that it is compared with, still on its own dates.
SELECT ce_start, ce_site, ex_type, exams, revenue
FROM {daily_fact}
WHERE ce_start BETWEEN DATE(:prior_first) AND DATE(:prior_last)
