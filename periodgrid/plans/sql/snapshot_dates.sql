SELECT DISTINCT date FROM {input_dates}
