SELECT camera_id,
       (row_number() OVER (PARTITION BY camera_id ORDER BY round(distance_m, 3), neighbour_id))::INTEGER
           AS neighbour_rank,
       neighbour_id, distance_m
FROM camera_distances WHERE camera_id <> neighbour_id AND distance_m <= 1000
QUALIFY neighbour_rank <= 3
