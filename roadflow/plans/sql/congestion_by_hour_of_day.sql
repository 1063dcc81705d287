SELECT * FROM hour_of_day_totals
