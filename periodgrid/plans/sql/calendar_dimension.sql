WITH days AS (
    SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date
    FROM {placed_cases}
), years AS (
    SELECT date, year(date) + CAST(month(date) >= 7 AS INTEGER) AS ending FROM days
)
SELECT
    date, year(date) AS year, month(date) AS month, day(date) AS day,
    dayname(date) AS day_name, monthname(date) AS month_name, week(date) AS week_number,
    'FY' || ending AS financial_year,
    1 + (date - make_date(ending - 1, 7, 1)) // 7 AS financial_week
FROM years
