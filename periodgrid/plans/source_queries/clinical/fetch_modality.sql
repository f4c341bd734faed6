-- Each modality's code, the name that budgets use, and its description.
SELECT sl_key, modality_short, modality_description
FROM {modalities}
