SELECT * REPLACE (nullif(clinic_key, '') AS clinic_key, nullif(modality_key, '') AS modality_key)
FROM {current_fact}
