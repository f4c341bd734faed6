SELECT * FROM {current_fact} ORDER BY date, clinic_key NULLS LAST, modality_key NULLS LAST
