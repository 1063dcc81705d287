SELECT record_id, well_formed, camera_id, event_time, zone, vehicle_count, avg_speed, congestion_index, status,
       camera_id IS NOT DISTINCT FROM partition_key AS key_matches
FROM decoded_records
