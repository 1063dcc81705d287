SELECT camera_id, event_time AS "timestamp", zone, vehicle_count, avg_speed, congestion_index, status
FROM decoded_lines WHERE event_time IS NOT NULL
