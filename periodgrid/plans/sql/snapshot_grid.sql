WITH services AS (
    SELECT *, unnest((SELECT list(modalities) FROM modalities)) AS m FROM clinics
)
SELECT
    sl_key AS clinic_key, clinic_short AS clinic, clinic_description,
    m.sl_key AS modality_key, m.modality_short AS modality, m.modality_description AS modality_description,
    unnest((SELECT list(date) FROM {snapshot_dates})) AS date
FROM services
