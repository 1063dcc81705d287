SELECT floor(latitude::DECIMAL(9, 6) * 100)::INTEGER AS cell_lat,
       floor(longitude::DECIMAL(9, 6) * 100)::INTEGER AS cell_lon,
       hour(event_time)::INTEGER AS hour_of_day, count(DISTINCT camera_id) AS cameras, count(*) AS readings,
       avg(congestion_index) AS avg_congestion
FROM timed_readings JOIN cameras USING (camera_id)
WHERE congestion_index IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180
GROUP BY ALL
