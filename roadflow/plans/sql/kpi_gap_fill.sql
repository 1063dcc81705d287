WITH days AS (SELECT DISTINCT zone, date_trunc('day', window_start) AS day FROM finite_kpis),
slots AS (SELECT zone, day + to_minutes(5 * n) AS window_start FROM days, range(288) AS numbers (n)),
framed AS (
    SELECT s.zone, s.window_start, k.congestion AS stored, epoch(s.window_start) AS t,
           last_value(k.congestion IGNORE NULLS) OVER earlier AS v0, max(epoch(k.window_start)) OVER earlier AS t0,
           first_value(k.congestion IGNORE NULLS) OVER later AS v1, min(epoch(k.window_start)) OVER later AS t1
    FROM slots s
    LEFT JOIN finite_kpis k
      ON k.zone IS NOT DISTINCT FROM s.zone AND k.window_start = s.window_start AND k.congestion IS NOT NULL
    WINDOW earlier AS (PARTITION BY s.zone ORDER BY s.window_start ROWS UNBOUNDED PRECEDING),
           later AS (PARTITION BY s.zone ORDER BY s.window_start ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT zone, window_start,
       coalesce(stored, if(t1 - t0 <= 1800, v0 + (v1 - v0) * (t - t0) / (t1 - t0), NULL)) AS congestion,
       CASE WHEN stored IS NOT NULL THEN 'stored' WHEN t1 - t0 <= 1800 THEN 'interpolated' ELSE 'missing' END AS source
FROM framed
