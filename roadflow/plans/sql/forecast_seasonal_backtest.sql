WITH errors AS (
    SELECT h.zone, method, h.value - p.value AS error
    FROM hourly_history h
    CROSS JOIN (VALUES ('last_hour', 1), ('last_day', 24), ('last_week', 168)) AS methods (method, hours)
    JOIN hourly_history p ON p.zone IS NOT DISTINCT FROM h.zone AND p.window_start = h.window_start - to_hours(hours)
    QUALIFY count(*) OVER (PARTITION BY h.zone, h.window_start) = 3
)
SELECT zone, method, count(*) AS tested_hours, avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse FROM errors
GROUP BY ALL
