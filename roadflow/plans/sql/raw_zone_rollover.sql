SELECT date_trunc('hour', landed.arrival_time) AS arrival_hour,
       landed.arrival_time < (SELECT date_trunc('hour', max(arrival_time)) FROM stream_records) AS compacted,
       event_time IS NOT NULL AS accepted,
       camera_id, event_time AS "timestamp", zone, vehicle_count, avg_speed, congestion_index, status
FROM stream_records landed
LEFT JOIN decoded_records sound ON sound.record_id = landed.record_id AND event_time IS NOT NULL
