WITH days AS (
    SELECT zone, event_time::DATE AS day, sum(vehicle_count)::BIGINT AS vehicles,
           avg(congestion_index) AS avg_congestion
    FROM timed_readings GROUP BY ALL
)
SELECT d.*, p.vehicles AS vehicles_week_before, p.avg_congestion AS congestion_week_before,
       if(p.vehicles > 0, d.vehicles / p.vehicles, NULL) AS vehicles_ratio
FROM days d LEFT JOIN days p ON p.zone IS NOT DISTINCT FROM d.zone AND p.day = d.day - 7
