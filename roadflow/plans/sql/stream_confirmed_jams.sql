WITH critical AS (SELECT * FROM record_readings WHERE congestion_index > 0.85)
SELECT a.record_id, a.camera_id, a.zone, a.event_time, min(b.event_time) AS confirmed_at
FROM critical a JOIN critical b
  ON b.zone = a.zone AND b.camera_id <> a.camera_id
 AND b.event_time BETWEEN a.event_time AND a.event_time + INTERVAL 5 MINUTE
GROUP BY ALL
