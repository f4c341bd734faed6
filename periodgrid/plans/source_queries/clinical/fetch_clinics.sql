-- Each clinic's code, the name that budgets use, and its description.
SELECT sl_key, clinic_short, clinic_description
FROM {clinics}
