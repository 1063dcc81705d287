WITH kept AS (
    SELECT * FROM timed_readings
    WHERE camera_id IS NOT NULL AND vehicle_count IS NOT NULL AND avg_speed IS NOT NULL AND congestion_index IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY camera_id, event_time
                               ORDER BY vehicle_count DESC, avg_speed DESC, congestion_index DESC) = 1
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY camera_id ORDER BY event_time)
              - row_number() OVER (PARTITION BY camera_id, vehicle_count, avg_speed, congestion_index
                                   ORDER BY event_time) AS run
    FROM kept
)
SELECT camera_id, min(event_time) AS run_start, max(event_time) AS run_end, count(*) AS readings,
       vehicle_count, avg_speed, congestion_index
FROM numbered GROUP BY camera_id, vehicle_count, avg_speed, congestion_index, run HAVING count(*) >= 5
