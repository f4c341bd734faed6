SELECT ce_serial, ce_site, clinic_key FROM {placed_cases}
