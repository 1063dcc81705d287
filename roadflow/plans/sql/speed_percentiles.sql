WITH groups AS (
    SELECT zone, hour(event_time)::INTEGER AS hour_of_day, count(*) AS readings,
           list(avg_speed ORDER BY avg_speed) AS speeds
    FROM timed_readings WHERE avg_speed IS NOT NULL GROUP BY ALL
)
SELECT zone, hour_of_day, readings, speeds[(15 * readings + 99) // 100] AS p15,
       speeds[(50 * readings + 99) // 100] AS p50, speeds[(85 * readings + 99) // 100] AS p85
FROM groups
