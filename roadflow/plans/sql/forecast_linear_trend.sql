SELECT zone, TIMESTAMPTZ '2025-03-17 00:00:00+00' + to_hours(ahead) AS forecast_hour,
       greatest(0, least(1, regr_intercept(value, step) + regr_slope(value, step) * ahead)) AS forecast_congestion,
       count(*) AS history_hours
FROM recent_hours, range(3) AS horizon (ahead) GROUP BY zone, ahead HAVING count(*) >= 2
