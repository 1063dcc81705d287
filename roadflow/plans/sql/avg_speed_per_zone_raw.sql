SELECT zone, count(avg_speed) AS speed_readings, avg(avg_speed) AS avg_speed_zone,
       sum(avg_speed * vehicle_count) FILTER (vehicle_count > 0)
           / sum(vehicle_count) FILTER (vehicle_count > 0 AND avg_speed IS NOT NULL) AS vehicle_weighted_speed
FROM parsed_readings GROUP BY zone
