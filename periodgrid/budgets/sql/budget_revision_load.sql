SELECT * EXCLUDE (submitted) FROM {parsed_revisions}
