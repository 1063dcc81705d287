WITH main AS (
    SELECT camera_id, zone AS main_zone FROM readings WHERE zone IS NOT NULL GROUP BY camera_id, zone
    QUALIFY row_number() OVER (PARTITION BY camera_id ORDER BY count(*) DESC, zone) = 1
)
SELECT r.camera_id, count(*) AS readings, m.main_zone, c.zone AS registered_zone,
       count(*) FILTER (r.zone <> c.zone) AS mismatched_readings,
       CASE WHEN c.camera_id IS NULL THEN 'unregistered' WHEN m.main_zone IS NULL OR c.zone IS NULL THEN 'unknown'
            WHEN m.main_zone <> c.zone THEN 'moved' ELSE 'ok' END AS verdict
FROM readings r LEFT JOIN main m ON m.camera_id = r.camera_id LEFT JOIN cameras c ON c.camera_id = r.camera_id
WHERE r.camera_id IS NOT NULL GROUP BY r.camera_id, m.main_zone, c.camera_id, c.zone
