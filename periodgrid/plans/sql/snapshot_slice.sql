SELECT *
FROM {comparison_snapshot}
WHERE clinic = 'VELMORRAK' AND modality = 'SONO' AND date BETWEEN DATE '2024-02-29' AND DATE '2025-02-28'
