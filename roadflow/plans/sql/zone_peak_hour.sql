WITH counted AS (SELECT * FROM stored_kpis WHERE vehicle_count_total IS NOT NULL),
spans AS (
    SELECT s.zone, s.window_start::DATE AS day, s.window_start AS peak_start,
           sum(w.vehicle_count_total)::BIGINT AS peak_vehicles, count(*) AS windows,
           max(w.vehicle_count_total) AS busiest
    FROM counted s, range(12) AS steps (n), counted w
    WHERE w.zone IS NOT DISTINCT FROM s.zone AND w.window_start = s.window_start + to_minutes(5 * n)
    GROUP BY ALL
)
SELECT * EXCLUDE (busiest), if(busiest > 0, peak_vehicles / (12 * busiest), NULL) AS peak_hour_factor
FROM spans QUALIFY row_number() OVER (PARTITION BY zone, day ORDER BY peak_vehicles DESC, peak_start) = 1
