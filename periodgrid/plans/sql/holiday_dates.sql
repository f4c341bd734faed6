SELECT DISTINCT date FROM {dated_holidays} WHERE date IS NOT NULL
