SELECT date, clinic_key, modality_key, exams AS exams_prior, revenue AS revenue_prior
FROM {fact_history}
WHERE date BETWEEN DATE '2023-03-02' AND DATE '2024-03-15'
