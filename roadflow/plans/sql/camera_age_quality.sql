WITH judged AS (
    SELECT camera_id, (event_time IS NOT NULL AND vehicle_count >= 0 AND avg_speed >= 0
                       AND congestion_index BETWEEN 0 AND 1) IS NOT TRUE AS faulty
    FROM parsed_readings
)
SELECT installation_year, count(DISTINCT camera_id) AS cameras, count(*) FILTER (faulty IS NULL) AS silent_cameras,
       count(faulty) AS readings, count(*) FILTER (faulty) AS faulty_readings, avg(faulty::INTEGER) AS fault_rate
FROM cameras LEFT JOIN judged USING (camera_id) GROUP BY installation_year
