SELECT * FROM critical_window_counts
