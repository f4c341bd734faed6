SELECT
    jo_serial, jo_cx_serial,
    CASE
        WHEN cx_serial IS NULL THEN 'unknown_procedure'
        WHEN cx_ce_serial <> at_source_key THEN 'other_case'
        WHEN cx_key <> jo_ref_key THEN 'other_exam'
    END AS fault,
    at_source_key AS ledger_case, cx_ce_serial AS procedure_case, jo_amount
FROM account_journal j
LEFT JOIN account_transact t ON t.at_serial = j.jo_at_serial
LEFT JOIN case_procedure p ON p.cx_serial = j.jo_cx_serial
WHERE jo_cx_serial IS NOT NULL AND fault IS NOT NULL
