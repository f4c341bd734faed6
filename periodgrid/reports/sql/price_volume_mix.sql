WITH per_exam AS (
    SELECT
        clinic_key, ex_serial,
        sum(if(financial_year = 2024, exams, 0)) AS q0, sum(if(financial_year = 2024, revenue, 0)) AS r0,
        sum(if(financial_year = 2025, exams, 0)) AS q1, sum(if(financial_year = 2025, revenue, 0)) AS r1,
        q0 > 0 AND q1 > 0 AS common
    FROM {clinic_lines}
    WHERE date BETWEEN DATE '2023-07-01' AND DATE '2024-02-28' OR date BETWEEN DATE '2024-07-01' AND DATE '2025-02-28'
    GROUP BY clinic_key, ex_serial
)
SELECT
    clinic_key,
    sum(r0) FILTER (common) AS revenue_prior,
    CAST(revenue_prior AS DOUBLE) * sum(q1) FILTER (common) / sum(q0) FILTER (common) AS after_volume,
    sum(CAST(r0 AS DOUBLE) * q1 / nullif(q0, 0)) FILTER (common) AS after_mix,
    sum(r1) FILTER (common) AS revenue,
    sum(if(common, 0, r1 - r0)) AS other_change
FROM per_exam
GROUP BY clinic_key
HAVING bool_or(common)
