-- A full rebuild from the changed cases, less the fact as it was.
WITH both_states AS (
    SELECT CAST(ce_start AS DATE) AS date, upper(trim(ce_site, ' ')) AS clinic_key, modality_key, cx_quantity, jo_amount
    FROM {source_lines}
    JOIN {case_change_upsert} USING (ce_serial)
    JOIN {typed_exams} USING (ex_serial)
    WHERE ce_start IS NOT NULL AND ce_site IS NOT NULL AND modality_key IS NOT NULL
    UNION ALL
    SELECT date, clinic_key, modality_key, -exams, -revenue FROM {service_lines}
)
SELECT
    date, clinic_key, modality_key,
    CAST(coalesce(sum(cx_quantity), 0) AS BIGINT) AS exams_delta, coalesce(sum(jo_amount), 0) AS revenue_delta
FROM both_states
GROUP BY ALL
HAVING exams_delta <> 0 OR revenue_delta <> 0
