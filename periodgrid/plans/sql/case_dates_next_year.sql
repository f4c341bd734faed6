SELECT *, CAST(date + INTERVAL 1 YEAR AS DATE) AS next_year FROM {case_dates}
