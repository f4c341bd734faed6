SELECT *, strftime(date, '%Y-%m-%d') AS date_text FROM {case_dates}
