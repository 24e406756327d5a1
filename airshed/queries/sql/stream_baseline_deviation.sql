SELECT * FROM baseline_deviation
