-- The readings that have a readable timestamp.
SELECT camera_id, zone, vehicle_count, avg_speed, congestion_index, status, event_time
FROM parsed_readings WHERE event_time IS NOT NULL
