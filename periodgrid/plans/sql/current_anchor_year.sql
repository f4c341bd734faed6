SELECT
    year(min(date)) AS anchor_year,
    coalesce(day(last_day(make_date(anchor_year, 2, 1))) = 29, false) AS is_leap
FROM {current_fact}
