WITH deciding AS (
    SELECT DISTINCT *
    FROM case_event_changes
    WHERE change_kind IN ('I', 'U', 'D')
    QUALIFY change_id = max(change_id) OVER (PARTITION BY ce_serial)
)
SELECT
    ce_serial,
    if(change_id IS NULL, c.ce_start, d.ce_start) AS ce_start,
    if(change_id IS NULL, c.ce_site, d.ce_site) AS ce_site,
    ce_patient, change_id
FROM case_event c
FULL JOIN deciding d USING (ce_serial)
WHERE change_kind IS DISTINCT FROM 'D'
