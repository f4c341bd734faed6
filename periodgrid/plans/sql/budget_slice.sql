SELECT *
FROM {renamed_budget}
WHERE clinic = 'VELMORRAK' AND modality = 'SONO' AND date BETWEEN DATE '2024-07-01' AND DATE '2025-06-30'
