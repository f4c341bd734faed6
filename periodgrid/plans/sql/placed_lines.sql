-- Source lines whose case and exam exist and whose case has a date.
SELECT
    *,
    CAST(date_trunc('month', date) AS DATE) AS month,
    year(date) + CAST(month(date) >= 7 AS INTEGER) AS financial_year,
    coalesce(cx_quantity, 0) AS exams,
    coalesce(jo_amount, 0) AS revenue
FROM {source_lines}
JOIN {placed_cases} USING (ce_serial)
JOIN {typed_exams} USING (ex_serial)
WHERE date IS NOT NULL
