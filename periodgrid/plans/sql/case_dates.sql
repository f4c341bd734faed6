SELECT ce_serial, date FROM {placed_cases}
