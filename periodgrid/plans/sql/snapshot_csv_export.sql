-- Empty text comes back as null; everything else survives.
SELECT * REPLACE (
    nullif(day_name, '') AS day_name,
    nullif(month_name, '') AS month_name,
    nullif(financial_year, '') AS financial_year,
    nullif(clinic_key, '') AS clinic_key,
    nullif(clinic, '') AS clinic,
    nullif(clinic_description, '') AS clinic_description,
    nullif(modality_key, '') AS modality_key,
    nullif(modality, '') AS modality,
    nullif(modality_description, '') AS modality_description,
    nullif(public_holiday, '') AS public_holiday
)
FROM {comparison_snapshot}
