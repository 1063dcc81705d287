SELECT zone, avg(avg_speed) AS avg_speed, avg(congestion) AS avg_congestion,
       sum(vehicle_count_total)::BIGINT AS vehicles,
       count(*) AS windows, count(*) FILTER (critical_flag = 'CRITICAL') AS critical_windows
FROM finite_kpis GROUP BY zone
