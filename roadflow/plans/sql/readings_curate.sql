SELECT * EXCLUDE (speed_not_finite, congestion_not_finite),
       CASE WHEN event_time IS NULL THEN 'bad_time'
            WHEN regexp_full_match(coalesce(camera_id, ''), ' *') THEN 'no_camera'
            WHEN regexp_full_match(coalesce(zone, ''), ' *') THEN 'no_zone'
            WHEN vehicle_count < 0 THEN 'bad_count'
            WHEN avg_speed < 0 OR speed_not_finite THEN 'bad_speed'
            WHEN congestion_index NOT BETWEEN 0 AND 1 OR congestion_not_finite THEN 'bad_congestion'
            ELSE 'accepted' END AS verdict
FROM parsed_readings
