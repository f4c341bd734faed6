SELECT cx_serial, date, ce_site, ex_type, cx_quantity AS exams FROM {placed_lines} WHERE cx_serial IS NOT NULL
