SELECT zone, avg(avg_speed) AS avg_speed_zone FROM finite_kpis GROUP BY zone
