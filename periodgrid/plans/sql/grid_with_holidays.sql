SELECT g.*, public_holiday FROM {snapshot_grid} g LEFT JOIN {dated_holidays} h ON h.date IS NOT DISTINCT FROM g.date
