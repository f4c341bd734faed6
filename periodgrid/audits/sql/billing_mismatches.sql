SELECT
    ce_serial, ex_serial, date,
    CASE
        WHEN sum(l.exams) > 0 AND count(jo_serial) = 0 THEN 'unbilled'
        WHEN sum(l.exams) > 0 AND sum(l.revenue) <= 0 THEN 'netted_out'
        WHEN sum(l.exams) <= 0 AND sum(l.revenue) > 0 THEN 'not_performed'
    END AS mismatch,
    CAST(sum(l.exams) AS BIGINT) AS exams, sum(l.revenue) AS revenue
FROM {placed_lines} l
WHERE date <= DATE '2025-03-15'
GROUP BY ce_serial, ex_serial, date
HAVING mismatch IS NOT NULL
