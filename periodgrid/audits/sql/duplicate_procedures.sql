WITH marked AS (
    SELECT *, coalesce(cx_entered <= lag(cx_entered) OVER alike + INTERVAL 600 SECOND, false) AS is_repeat
    FROM case_procedure
    WHERE cx_ce_serial IS NOT NULL AND cx_entered IS NOT NULL AND cx_quantity <> 0
    WINDOW alike AS (PARTITION BY cx_ce_serial, cx_key, cx_quantity ORDER BY cx_entered, cx_serial)
)
SELECT
    cx_serial,
    last_value(CASE WHEN NOT is_repeat THEN cx_serial END IGNORE NULLS) OVER (
        PARTITION BY cx_ce_serial, cx_key, cx_quantity ORDER BY cx_entered, cx_serial
    ) AS original_serial,
    cx_ce_serial, cx_key, cx_quantity
FROM marked
QUALIFY is_repeat
