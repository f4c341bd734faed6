SELECT * EXCLUDE (date_value) FROM {snapshot_dates} LEFT JOIN calendar ON date_value IS NOT DISTINCT FROM date
