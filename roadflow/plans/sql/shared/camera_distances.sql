-- The great-circle distance between any two placed cameras, each with itself included.
WITH placed AS (SELECT * FROM cameras WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180)
SELECT a.camera_id, a.zone, b.camera_id AS neighbour_id, b.zone AS neighbour_zone,
       2 * 6371000 * asin(sqrt(least(1, pow(sin(radians(b.latitude - a.latitude) / 2), 2)
           + cos(radians(a.latitude)) * cos(radians(b.latitude))
           * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS distance_m
FROM placed a, placed b
