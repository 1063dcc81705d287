SELECT r.* EXCLUDE (speed_not_finite, congestion_not_finite, event_time), c.zone AS camera_zone,
       c.latitude, c.longitude, c.installation_year, c.camera_id IS NOT NULL AS registered
FROM parsed_readings r LEFT JOIN cameras c ON c.camera_id = r.camera_id
