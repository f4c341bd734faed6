SELECT *, CAST(ce_start AS DATE) AS date, upper(trim(ce_site, ' ')) AS clinic_key
FROM case_event
