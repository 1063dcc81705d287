-- The pairs of different zones with cameras within 500 m.
SELECT DISTINCT zone, neighbour_zone FROM camera_distances WHERE distance_m <= 500 AND zone <> neighbour_zone
