SELECT * FROM {case_dates} WHERE date >= DATE '2024-03-02'
