-- Each zone's mean congestion per hour, without error codes.
SELECT zone, date_trunc('hour', event_time) AS window_start, avg(congestion_index) AS value
FROM timed_readings WHERE congestion_index BETWEEN 0 AND 1 GROUP BY ALL
