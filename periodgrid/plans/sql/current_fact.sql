SELECT * FROM {fact_history} WHERE date >= DATE '2024-03-02'
