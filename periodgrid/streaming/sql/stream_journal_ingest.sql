SELECT
    CAST(jo_posted AS DATE) AS posted_date,
    CASE
        WHEN jo_posted IS NULL THEN 'no_time'
        WHEN jo_amount IS NULL THEN 'no_amount'
        WHEN jo_at_serial IS NULL THEN 'no_transaction'
        WHEN ex_serial IS NULL THEN 'no_exam'
        ELSE 'accepted'
    END AS status,
    count(*) AS line_count,
    coalesce(sum(jo_amount), 0) AS amount
FROM account_journal
LEFT JOIN exams ON ex_serial = jo_ref_key
GROUP BY ALL
