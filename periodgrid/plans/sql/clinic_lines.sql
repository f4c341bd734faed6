SELECT * FROM {placed_lines} WHERE clinic_key IS NOT NULL
