WITH lags AS (
    SELECT (zone, time_bucket(INTERVAL 5 MINUTE, event_time)) AS zone_window,
           max(epoch_us(event_time)) OVER (ORDER BY arrival_time, record_id
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               - epoch_us(event_time) AS lag_us
    FROM record_readings WHERE hours_ahead <= 4
)
SELECT allowance_minutes, (SELECT count(*) FROM lags) AS readings,
       count(lag_us) AS late_readings, count(DISTINCT zone_window) AS affected_windows
FROM (VALUES (10), (60), (180), (240), (480), (1440)) AS allowances (allowance_minutes)
LEFT JOIN lags ON lag_us > allowance_minutes * 60000000::BIGINT
GROUP BY allowance_minutes
