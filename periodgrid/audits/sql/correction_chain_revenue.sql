WITH RECURSIVE chains (root_serial, member, steps) AS (
    SELECT at_serial, at_serial, 0
    FROM account_transact t
    WHERE NOT EXISTS (FROM account_transact p WHERE p.at_serial = t.at_parent_serial)
    UNION ALL
    SELECT root_serial, at_serial, steps + 1 FROM chains JOIN account_transact ON at_parent_serial = member
)
SELECT
    root_serial, count(DISTINCT member) AS transaction_count, max(steps) AS depth,
    coalesce(sum(jo_amount) FILTER (steps = 0), 0) AS original_amount, coalesce(sum(jo_amount), 0) AS net_amount
FROM chains
LEFT JOIN account_journal ON jo_at_serial = member
GROUP BY root_serial
HAVING depth > 0
