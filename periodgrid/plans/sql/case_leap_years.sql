SELECT *, day(last_day(make_date(year(date), 2, 1))) = 29 AS is_leap FROM {case_dates}
