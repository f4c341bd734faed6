SELECT b.* EXCLUDE (modality), m.sl_key AS modality_key
FROM {clinic_budget} b
JOIN (SELECT DISTINCT sl_key, modality_short FROM modalities) m ON m.modality_short = b.modality
WHERE m.sl_key IS NOT NULL
