WITH uses (link, value, found) AS (
    SELECT 'cx_ce_serial', cx_ce_serial, cx_ce_serial IN (SELECT ce_serial FROM case_event) FROM case_procedure
    UNION ALL
    SELECT 'cx_key', cx_key, cx_key IN (SELECT ex_serial FROM exams) FROM case_procedure
    UNION ALL
    SELECT 'at_source_key', at_source_key, at_source_key IN (SELECT ce_serial FROM case_event) FROM account_transact
    UNION ALL
    SELECT 'at_parent_serial', at_parent_serial, at_parent_serial IN (SELECT at_serial FROM account_transact)
    FROM account_transact
    UNION ALL
    SELECT 'jo_at_serial', jo_at_serial, jo_at_serial IN (SELECT at_serial FROM account_transact) FROM account_journal
    UNION ALL
    SELECT 'jo_cx_serial', jo_cx_serial, jo_cx_serial IN (SELECT cx_serial FROM case_procedure) FROM account_journal
    UNION ALL
    SELECT 'jo_ref_key', jo_ref_key, jo_ref_key IN (SELECT ex_serial FROM exams) FROM account_journal
), links (link) AS (
    VALUES
        ('cx_ce_serial'), ('cx_key'), ('at_source_key'), ('at_parent_serial'),
        ('jo_at_serial'), ('jo_cx_serial'), ('jo_ref_key')
)
SELECT
    links.link,
    count(uses.link) AS total_rows,
    count(uses.link) - count(value) AS null_rows,
    count(value) FILTER (NOT found) AS orphan_rows,
    count(DISTINCT value) FILTER (NOT found) AS orphan_values
FROM links
LEFT JOIN uses ON uses.link = links.link
GROUP BY links.link
