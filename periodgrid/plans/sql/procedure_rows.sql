SELECT cx_serial, cx_ce_serial AS ce_serial, cx_key AS ex_serial, cx_quantity AS exams, cx_entered AS recorded_at
FROM case_procedure
