SELECT
    * REPLACE (CAST(exams AS DOUBLE) AS exams, CAST(exams_prior AS DOUBLE) AS exams_prior),
    nullif(concat_ws(
        ',',
        CASE WHEN date IS NULL THEN 'date' END,
        CASE WHEN length(day_name) > 10 THEN 'day_name' END,
        CASE WHEN length(month_name) > 10 THEN 'month_name' END,
        CASE WHEN length(financial_year) > 50 THEN 'financial_year' END,
        CASE WHEN length(clinic_key) > 10 THEN 'clinic_key' END,
        CASE WHEN length(clinic) > 100 THEN 'clinic' END,
        CASE WHEN length(clinic_description) > 100 THEN 'clinic_description' END,
        CASE WHEN length(modality_key) > 10 THEN 'modality_key' END,
        CASE WHEN length(modality) > 100 THEN 'modality' END,
        CASE WHEN length(modality_description) > 100 THEN 'modality_description' END,
        CASE WHEN length(public_holiday) > 50 THEN 'public_holiday' END
    ), '') AS violations
FROM {comparison_snapshot}
