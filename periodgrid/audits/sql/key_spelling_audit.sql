WITH used (field, spelling, normal_key, listed, row_count) AS (
    SELECT 'ce_site', ce_site, clinic_key, EXISTS (FROM clinics WHERE sl_key = clinic_key), count(*)
    FROM {placed_cases} GROUP BY ce_site, clinic_key
    UNION ALL
    SELECT 'ex_type', ex_type, modality_key, EXISTS (FROM modalities WHERE sl_key = modality_key), count(*)
    FROM {typed_exams} GROUP BY ex_type, modality_key
)
SELECT field, spelling, normal_key, count(*) OVER (PARTITION BY field, normal_key) AS spellings, listed, row_count
FROM used
WHERE spelling IS NOT NULL
QUALIFY spellings > 1 OR NOT listed
