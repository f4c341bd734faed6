WITH queued AS (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY at_source_key, jo_ref_key, jo_amount ORDER BY jo_posted NULLS LAST, jo_serial
        ) AS turn
    FROM account_journal j
    JOIN account_transact t ON t.at_serial = j.jo_at_serial
    WHERE at_source_key IS NOT NULL AND jo_ref_key IS NOT NULL
)
SELECT
    credit.jo_serial, credit.jo_amount, charge.jo_serial AS reversed_serial,
    CAST(credit.jo_posted AS DATE) - CAST(charge.jo_posted AS DATE) AS days_between
FROM queued credit
LEFT JOIN queued charge
    ON charge.at_source_key = credit.at_source_key AND charge.jo_ref_key = credit.jo_ref_key
    AND charge.jo_amount = -credit.jo_amount AND charge.turn = credit.turn
WHERE credit.jo_amount < 0
