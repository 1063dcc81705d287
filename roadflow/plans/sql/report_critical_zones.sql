SELECT * FROM critical_window_counts QUALIFY row_number() OVER (ORDER BY critical_events DESC, zone NULLS LAST) <= 10
