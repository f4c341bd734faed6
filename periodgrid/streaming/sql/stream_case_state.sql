SELECT
    ce_serial, change_id, count(*) OVER (PARTITION BY ce_serial) AS change_count, change_kind = 'D' AS deleted,
    if(deleted, NULL, ce_start) AS ce_start, if(deleted, NULL, ce_site) AS ce_site
FROM (SELECT DISTINCT * FROM case_event_changes WHERE change_kind IN ('I', 'U', 'D'))
QUALIFY change_id = max(change_id) OVER (PARTITION BY ce_serial)
