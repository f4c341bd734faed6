WITH uncovered AS (
    SELECT date, count(*) AS cases
    FROM {placed_cases}
    WHERE date > DATE '2024-03-01' AND NOT EXISTS (FROM calendar WHERE date_value = date)
    GROUP BY date
), starts AS (
    SELECT date AS first_date FROM uncovered WHERE date - 1 NOT IN (SELECT date FROM uncovered)
)
SELECT first_date, max(date) AS last_date, count(*) AS day_count, CAST(sum(cases) AS BIGINT) AS case_count
FROM uncovered
ASOF JOIN starts ON date >= first_date
GROUP BY first_date
