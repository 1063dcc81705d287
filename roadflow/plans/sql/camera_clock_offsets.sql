WITH offsets AS (
    SELECT camera_id, count(*) AS readings,
           list_sort(list(floor((epoch_us(event_time) - epoch_us(arrival_time)) / 60e6)::BIGINT)) AS minutes
    FROM record_readings WHERE camera_id IS NOT NULL GROUP BY camera_id
)
SELECT camera_id, readings, minutes[(5 * readings + 99) // 100] AS p5_minutes,
       minutes[(50 * readings + 99) // 100] AS p50_minutes, minutes[(95 * readings + 99) // 100] AS p95_minutes,
       CASE WHEN p50_minutes > 5 THEN 'ahead' WHEN p95_minutes < -5 THEN 'behind' ELSE 'ok' END AS clock
FROM offsets
