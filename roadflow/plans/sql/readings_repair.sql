WITH ids AS (
    SELECT nfc_normalize(lower(trim(camera_id, ' '))) AS plain, min(camera_id) AS spelling
    FROM cameras WHERE trim(camera_id, ' ') <> '' GROUP BY plain
), zones AS (
    SELECT nfc_normalize(lower(trim(zone, ' '))) AS plain, zone AS spelling
    FROM cameras WHERE trim(zone, ' ') <> '' GROUP BY zone
    QUALIFY row_number() OVER (PARTITION BY plain ORDER BY count(*) DESC, zone) = 1
), named AS (
    SELECT r.*, coalesce(c.camera_id, ids.spelling, r.camera_id) AS right_id
    FROM readings r LEFT JOIN cameras c ON c.camera_id = r.camera_id
    LEFT JOIN ids ON ids.plain = nfc_normalize(lower(trim(r.camera_id, ' ')))
), placed AS (
    SELECT r.*, if(coalesce(trim(r.zone, ' '), '') = '' AND trim(c.zone, ' ') <> '', c.zone, r.zone) AS filled_zone
    FROM named r LEFT JOIN cameras c ON c.camera_id = r.right_id
)
SELECT right_id AS camera_id, "timestamp", coalesce(spelling, filled_zone) AS zone, vehicle_count,
       if(isfinite(avg_speed), avg_speed, NULL) AS avg_speed,
       if(isfinite(congestion_index), congestion_index, NULL) AS congestion_index, status,
       r.camera_id AS raw_camera_id, r.zone AS raw_zone
FROM placed r LEFT JOIN zones ON plain = nfc_normalize(lower(trim(filled_zone, ' ')))
