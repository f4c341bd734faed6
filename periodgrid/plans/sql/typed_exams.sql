SELECT *, upper(trim(ex_type, ' ')) AS modality_key
FROM exams
