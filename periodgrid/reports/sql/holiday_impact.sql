WITH holidays AS {holiday_dates}, days AS (
    SELECT holiday, date, count(*) OVER (PARTITION BY holiday) - 1 AS compared
    FROM (SELECT h.date AS holiday, h.date - unnest([0, 7, 14, 21, 28]) AS date FROM holidays h)
    WHERE holiday <= DATE '2025-03-15' AND (date = holiday OR date NOT IN (FROM holidays))
), totals AS (
    SELECT
        holiday, clinic_key,
        CAST(sum(if(date = holiday, l.exams, 0)) AS BIGINT) AS exams,
        sum(if(date < holiday, l.exams, 0)) / nullif(compared, 0) AS usual_exams
    FROM days
    JOIN {clinic_lines} l USING (date)
    WHERE cx_serial IS NOT NULL
    GROUP BY holiday, clinic_key, compared
)
SELECT * RENAME (holiday AS date), CASE WHEN usual_exams > 0 THEN exams / usual_exams END AS ratio FROM totals
