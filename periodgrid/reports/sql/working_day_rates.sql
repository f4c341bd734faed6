WITH monthly AS (
    SELECT month, clinic_key, CAST(sum(exams) AS BIGINT) AS exams
    FROM {clinic_lines} WHERE cx_serial IS NOT NULL GROUP BY ALL
), days AS (
    SELECT DISTINCT month, CAST(unnest(range(month, month + INTERVAL 1 MONTH, INTERVAL 1 DAY)) AS DATE) AS day
    FROM monthly
), lengths AS (
    SELECT month, count(*) FILTER (isodow(day) <= 5 AND day NOT IN (FROM {holiday_dates})) AS working_days
    FROM days GROUP BY month
), rates AS (
    SELECT *, exams / nullif(working_days, 0) AS daily_rate FROM monthly JOIN lengths USING (month)
)
SELECT r.*, p.daily_rate AS prior_rate
FROM rates r
LEFT JOIN rates p ON p.clinic_key = r.clinic_key AND p.month = r.month - INTERVAL 1 YEAR
