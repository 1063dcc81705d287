SELECT record_id, partition_key, arrival_time, payload FROM stream_records
QUALIFY coalesce(lag(arrival_time) OVER (PARTITION BY partition_key, payload ORDER BY arrival_time, record_id)
                 < arrival_time - INTERVAL 4 HOUR, true)
