SELECT * FROM {extract_summary}
