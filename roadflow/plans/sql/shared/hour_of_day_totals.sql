-- The summed window congestion of each zone and hour of the day.
SELECT hour(window_start) AS hour_of_day, zone, sum(exact_congestion)::DOUBLE AS total_congestion
FROM finite_kpis GROUP BY ALL
