WITH believed AS (SELECT * FROM record_readings WHERE hours_ahead <= 4)
SELECT zone, avg(avg_speed) AS avg_speed, sum(vehicle_count)::BIGINT AS vehicle_count_total,
       avg(congestion_index) AS rolling_congestion_index,
       if(sum(congestion_index::DECIMAL(38, 6) - 0.70) > 0, 'CRITICAL', 'NORMAL') AS critical_flag,
       time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start, window_start + INTERVAL 5 MINUTE AS window_end
FROM believed
GROUP BY zone, window_start
HAVING critical_flag = 'CRITICAL' AND window_end <= (SELECT max(event_time) FROM believed) - INTERVAL 4 HOUR
