WITH gaps AS (
    SELECT camera_id, lag(event_time) OVER (PARTITION BY camera_id ORDER BY event_time) AS last_seen,
           event_time AS back_at,
           (epoch_us(back_at) - epoch_us(last_seen)) / 1e6 AS silent_seconds
    FROM timed_readings WHERE camera_id IS NOT NULL AND year(event_time) BETWEEN 2000 AND 2029
)
SELECT gaps.*, zone AS registered_zone FROM gaps LEFT JOIN cameras USING (camera_id) WHERE silent_seconds > 3 * 3600
