SELECT camera_id, record_id, event_time, r.zone, vehicle_count, avg_speed, congestion_index, latitude, longitude
FROM record_readings r LEFT JOIN cameras USING (camera_id)
WHERE camera_id IS NOT NULL AND hours_ahead <= 4
QUALIFY row_number() OVER (PARTITION BY camera_id ORDER BY event_time DESC, record_id DESC) = 1
