-- Every reading, with non-finite measures as null and its timestamp read.
SELECT camera_id, "timestamp", zone, vehicle_count,
       if(isfinite(avg_speed), avg_speed, NULL) AS avg_speed,
       if(isfinite(congestion_index), congestion_index, NULL) AS congestion_index,
       status,
       NOT isfinite(avg_speed) AS speed_not_finite,
       NOT isfinite(congestion_index) AS congestion_not_finite,
       CASE WHEN regexp_full_match("timestamp",
           ' *\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)? *')
            THEN try_cast(trim("timestamp") AS TIMESTAMPTZ) END AS event_time
FROM readings
