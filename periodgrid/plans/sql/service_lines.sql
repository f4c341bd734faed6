SELECT * FROM {clinic_lines} WHERE modality_key IS NOT NULL
