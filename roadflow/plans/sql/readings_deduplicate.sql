WITH variants AS (SELECT *, count(*) AS seen FROM timed_readings WHERE camera_id IS NOT NULL GROUP BY ALL)
SELECT camera_id, event_time, zone, vehicle_count, avg_speed, congestion_index, status,
       (sum(seen) OVER instant)::BIGINT AS copies, count(*) OVER instant > 1 AS conflicting
FROM variants
WINDOW instant AS (PARTITION BY camera_id, event_time)
QUALIFY row_number() OVER (PARTITION BY camera_id, event_time
                           ORDER BY vehicle_count DESC NULLS LAST, congestion_index DESC NULLS LAST,
                                    avg_speed DESC NULLS LAST, zone DESC NULLS LAST, status DESC NULLS LAST) = 1
