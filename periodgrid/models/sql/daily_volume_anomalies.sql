WITH days AS (
    SELECT DISTINCT
        sl_key AS clinic_key,
        CAST(unnest(generate_series(DATE '2024-01-06', DATE '2025-03-15', INTERVAL 1 DAY)) AS DATE) AS date
    FROM clinics
    WHERE sl_key IS NOT NULL
), daily AS (
    SELECT date, clinic_key, CAST(coalesce(sum(exams), 0) AS BIGINT) AS exams
    FROM days LEFT JOIN {clinic_lines} USING (date, clinic_key) GROUP BY ALL
), histories AS (
    SELECT *, list(CAST(exams AS DOUBLE)) OVER eight_weeks AS history, median(exams) OVER eight_weeks AS expected
    FROM daily
    WINDOW eight_weeks AS (PARTITION BY clinic_key, isodow(date) ORDER BY date ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING)
)
SELECT
    date, clinic_key, exams, expected,
    greatest(list_median([abs(past - expected) FOR past IN history]), 1) AS spread,
    (exams - expected) / spread AS score
FROM histories
WHERE date >= DATE '2024-03-02' AND abs(score) > 4
