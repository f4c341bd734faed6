WITH marked AS (
    SELECT *, coalesce(jo_posted <= lag(jo_posted) OVER alike + INTERVAL 600 SECOND, false) AS is_repeat
    FROM account_journal
    WHERE jo_at_serial IS NOT NULL AND jo_posted IS NOT NULL AND jo_amount <> 0
    WINDOW alike AS (PARTITION BY jo_at_serial, jo_cx_serial, jo_ref_key, jo_amount ORDER BY jo_posted, jo_serial)
)
SELECT
    jo_serial,
    last_value(CASE WHEN NOT is_repeat THEN jo_serial END IGNORE NULLS) OVER (
        PARTITION BY jo_at_serial, jo_cx_serial, jo_ref_key, jo_amount ORDER BY jo_posted, jo_serial
    ) AS original_serial,
    jo_amount
FROM marked
QUALIFY is_repeat
