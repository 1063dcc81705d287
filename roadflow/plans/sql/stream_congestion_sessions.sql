WITH marked AS (
    SELECT *, event_time > lag(event_time) OVER (PARTITION BY camera_id ORDER BY event_time) + INTERVAL 15 MINUTE
        AS after_gap
    FROM timed_readings WHERE camera_id IS NOT NULL AND congestion_index > 0.85
), numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY camera_id ORDER BY event_time) AS session FROM marked
)
SELECT camera_id, min(event_time) AS first_time, max(event_time) AS last_time, count(*) AS readings,
       max(congestion_index) AS peak_congestion
FROM numbered GROUP BY camera_id, session
