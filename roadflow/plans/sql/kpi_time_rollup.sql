WITH levels AS (
    SELECT 'zone_hour' AS level, zone AS level_zone, date_trunc('hour', window_start) AS period_start, *
    FROM finite_kpis
    UNION ALL SELECT 'zone_day', zone, date_trunc('day', window_start), * FROM finite_kpis
    UNION ALL SELECT 'zone', zone, NULL, * FROM finite_kpis
    UNION ALL SELECT 'day', NULL, date_trunc('day', window_start), * FROM finite_kpis
    UNION ALL SELECT 'total', NULL, NULL, * FROM finite_kpis
)
SELECT level, level_zone AS zone, period_start, count(*) AS windows,
       count(*) FILTER (critical_flag = 'CRITICAL') AS critical_windows, sum(vehicle_count_total)::BIGINT AS vehicles,
       avg(avg_speed) AS avg_speed, avg(congestion) AS avg_congestion
FROM levels GROUP BY level, level_zone, period_start
