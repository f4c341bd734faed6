SELECT ce_serial, ce_start, at_serial AS invoice_serial, at_created AS invoiced_at, at_serial IS NULL AS overdue
FROM case_event
LEFT JOIN account_transact
    ON at_source_key = ce_serial AND at_kind = 'INVOICE' AND at_created BETWEEN ce_start AND ce_start + INTERVAL 72 HOUR
WHERE ce_start < '2025-03-13'
QUALIFY row_number() OVER (PARTITION BY ce_serial ORDER BY at_created, at_serial) = 1
