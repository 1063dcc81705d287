SELECT camera_id, zone, event_time, count(*) OVER frame AS frame_readings,
       avg(congestion_index) OVER frame AS rolling_congestion, avg(avg_speed) OVER frame AS rolling_speed
FROM timed_readings
WINDOW frame AS (PARTITION BY zone ORDER BY epoch_us(event_time) RANGE BETWEEN 299999999 PRECEDING AND CURRENT ROW)
