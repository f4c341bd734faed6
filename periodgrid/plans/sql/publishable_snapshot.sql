SELECT * EXCLUDE (violations) FROM {checked_snapshot} WHERE violations IS NULL
