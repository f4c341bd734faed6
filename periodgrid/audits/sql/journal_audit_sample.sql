WITH running AS (
    SELECT
        jo_serial, jo_amount,
        coalesce(abs(jo_amount), 0) AS size,
        sum(size) OVER (ORDER BY jo_serial) AS running_total
    FROM account_journal
)
SELECT
    jo_serial, jo_amount, running_total,
    CAST(
        (CAST(running_total * 100 AS HUGEINT) + 500000) // 1000000
        - (CAST((running_total - size) * 100 AS HUGEINT) + 500000) // 1000000
    AS BIGINT) AS hits
FROM running
WHERE hits > 0
