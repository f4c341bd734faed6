SELECT date, clinic_key, modality_key, revenue FROM {spelling_totals} WHERE has_revenue AND date >= DATE '2024-03-02'
