WITH both_sources AS (SELECT * FROM timed_readings UNION ALL BY NAME SELECT * FROM record_readings)
SELECT zone, avg(avg_speed) AS avg_speed, sum(vehicle_count)::BIGINT AS vehicle_count_total,
       avg(congestion_index) AS rolling_congestion_index,
       if(sum(congestion_index::DECIMAL(38, 6) - 0.70) > 0, 'CRITICAL', 'NORMAL') AS critical_flag,
       time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start, window_start + INTERVAL 5 MINUTE AS window_end
FROM both_sources
GROUP BY zone, window_start
