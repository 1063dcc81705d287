-- Each zone's mean congestion per hour.
SELECT zone, date_trunc('hour', event_time) AS window_start, avg(congestion_index) AS hourly_congestion
FROM timed_readings GROUP BY ALL
