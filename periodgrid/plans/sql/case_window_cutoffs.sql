SELECT *, make_date(year(date) - 1, month(date), 1) AS cutoff FROM {case_dates}
