SELECT jo_serial, date, ce_site, ex_type, jo_amount AS revenue FROM {placed_lines} WHERE jo_serial IS NOT NULL
