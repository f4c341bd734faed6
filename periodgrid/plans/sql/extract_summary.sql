SELECT
    'fetch_budget' AS extract_name, 'planning' AS source_system, count(*) AS row_count,
    count(*) - count(date) AS null_dates, min(date) AS first_date, max(date) AS last_date
FROM budget
UNION ALL
SELECT 'fetch_dates', 'planning', count(*), count(*) - count(date_value), min(date_value), max(date_value)
FROM calendar
UNION ALL
SELECT 'fetch_public_holidays', 'planning', count(*), count(*) - count(date), min(date), max(date)
FROM {dated_holidays}
UNION ALL
SELECT 'fetch_current_year', 'clinical', count(*), 0, min(date), max(date) FROM {current_fact}
UNION ALL
SELECT 'fetch_prior_year', 'clinical', count(*), 0, min(date), max(date) FROM {prior_fact}
UNION ALL
SELECT 'fetch_clinics', 'clinical', count(*), NULL, NULL, NULL FROM clinics
UNION ALL
SELECT 'fetch_modality', 'clinical', count(*), NULL, NULL, NULL FROM modalities
