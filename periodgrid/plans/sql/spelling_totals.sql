-- Totals per day and raw spelling of site and type, labelled with the tidied codes.
SELECT
    date, clinic_key, modality_key,
    CAST(sum(cx_quantity) AS BIGINT) AS exams,
    sum(jo_amount) AS revenue,
    count(cx_serial) > 0 AS has_volume,
    count(jo_serial) > 0 AS has_revenue
FROM {placed_lines}
GROUP BY date, clinic_key, modality_key, ce_site, ex_type
