SELECT * FROM hour_of_day_totals
QUALIFY row_number() OVER (PARTITION BY hour_of_day ORDER BY total_congestion DESC NULLS LAST, zone NULLS LAST) <= 5
