WITH keyed (table_name, key_date, key_clinic, key_modality, copies) AS (
    SELECT 'budget', date, clinic, modality, n FROM (SELECT *, count(*) AS n FROM budget GROUP BY ALL)
    UNION ALL
    SELECT 'calendar', date_value, NULL, NULL, n FROM (SELECT *, count(*) AS n FROM calendar GROUP BY ALL)
    UNION ALL
    SELECT 'public_holidays', date, NULL, NULL, n FROM (SELECT *, count(*) AS n FROM {dated_holidays} GROUP BY ALL)
    UNION ALL
    SELECT 'clinics', NULL, sl_key, NULL, n FROM (SELECT *, count(*) AS n FROM clinics GROUP BY ALL)
    UNION ALL
    SELECT 'modalities', NULL, NULL, sl_key, n FROM (SELECT *, count(*) AS n FROM modalities GROUP BY ALL)
)
SELECT * EXCLUDE (copies), CAST(sum(copies) AS BIGINT) AS row_count, count(*) AS distinct_rows
FROM keyed
GROUP BY ALL
HAVING row_count > 1
