-- Every procedure, and every journal line with a transaction, by the case and exam that it names.
SELECT cx_ce_serial AS ce_serial, cx_key AS ex_serial, cx_serial, cx_quantity, cx_entered AS recorded_at
FROM case_procedure
UNION ALL BY NAME
SELECT t.at_source_key AS ce_serial, j.jo_ref_key AS ex_serial, j.jo_serial, j.jo_amount, j.jo_posted AS recorded_at
FROM account_journal j
JOIN account_transact t ON t.at_serial = j.jo_at_serial
