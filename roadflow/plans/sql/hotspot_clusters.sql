WITH RECURSIVE hot AS (
    SELECT date_trunc('hour', event_time) AS window_start, camera_id
    FROM timed_readings GROUP BY ALL HAVING sum(congestion_index::DECIMAL(38, 6) - 0.70) > 0
), links AS MATERIALIZED (
    SELECT a.window_start, a.camera_id, d.neighbour_id
    FROM hot a JOIN camera_distances d USING (camera_id)
    JOIN hot b ON b.window_start = a.window_start AND b.camera_id = d.neighbour_id
    WHERE d.distance_m <= 500
), reached AS (
    SELECT * FROM links
    UNION
    SELECT r.window_start, r.camera_id, l.neighbour_id
    FROM reached r JOIN links l ON l.window_start = r.window_start AND l.camera_id = r.neighbour_id
)
SELECT window_start, camera_id, min(neighbour_id) AS hotspot_id, count(*) AS hotspot_cameras FROM reached GROUP BY ALL
