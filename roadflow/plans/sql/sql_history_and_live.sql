WITH windows AS (
    SELECT zone, window_start, vehicle_count_total, true AS stored FROM stored_kpis
    UNION ALL
    SELECT c.zone, c.window_start, c.vehicle_count_total, false
    FROM computed_kpis c
    ANTI JOIN stored_kpis s ON s.zone IS NOT DISTINCT FROM c.zone AND s.window_start = c.window_start
)
SELECT zone, window_start::DATE AS day, count(*) FILTER (stored) AS stored_windows,
       count(*) FILTER (NOT stored) AS live_windows, sum(vehicle_count_total)::BIGINT AS vehicles
FROM windows GROUP BY ALL
