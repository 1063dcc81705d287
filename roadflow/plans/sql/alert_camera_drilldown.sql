WITH per_camera AS (
    SELECT zone, time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start, camera_id, count(*) AS readings,
           sum(congestion_index::DECIMAL(38, 6) - 0.70) AS excess
    FROM timed_readings WHERE congestion_index IS NOT NULL GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY zone, window_start ORDER BY excess DESC, camera_id NULLS LAST)
        AS camera_rank
    FROM per_camera QUALIFY sum(excess) OVER (PARTITION BY zone, window_start) > 0
)
SELECT r.zone, window_start, camera_rank::INTEGER AS camera_rank, camera_id, readings, excess::DOUBLE AS excess,
       latitude, longitude
FROM ranked r LEFT JOIN cameras USING (camera_id) WHERE camera_rank <= 3
