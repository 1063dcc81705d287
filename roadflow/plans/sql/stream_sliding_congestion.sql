SELECT zone, date_trunc('minute', event_time) - to_minutes(back) AS window_start,
       window_start + INTERVAL 5 MINUTE AS window_end,
       count(*) AS readings, avg(congestion_index) AS rolling_congestion_index, avg(avg_speed) AS avg_speed
FROM timed_readings, range(5) AS steps (back) GROUP BY zone, window_start
