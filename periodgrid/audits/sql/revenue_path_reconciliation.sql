WITH ledger AS (
    SELECT month, clinic_key, modality_key, sum(revenue) AS revenue
    FROM {service_lines} WHERE jo_serial IS NOT NULL GROUP BY ALL
), retired AS (
    SELECT CAST(date_trunc('month', date) AS DATE) AS month, clinic_key, modality_key, sum(jo_amount) AS revenue
    FROM account_journal j
    JOIN case_procedure p ON p.cx_serial = j.jo_cx_serial
    JOIN {placed_cases} c ON c.ce_serial = p.cx_ce_serial
    JOIN {typed_exams} e ON e.ex_serial = p.cx_key
    WHERE date IS NOT NULL AND clinic_key IS NOT NULL AND modality_key IS NOT NULL
    GROUP BY ALL
)
SELECT
    month, clinic_key, modality_key,
    coalesce(ledger.revenue, 0) AS ledger_revenue,
    coalesce(retired.revenue, 0) AS procedure_revenue,
    ledger_revenue - procedure_revenue AS difference
FROM ledger
FULL JOIN retired USING (month, clinic_key, modality_key)
