SELECT date, clinic_key, modality_key, exams FROM {spelling_totals} WHERE has_volume AND date >= DATE '2024-03-02'
