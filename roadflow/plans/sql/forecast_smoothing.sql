WITH RECURSIVE series AS MATERIALIZED (
    SELECT zone, value, hour(window_start) + 1 AS slot,
           row_number() OVER (PARTITION BY zone ORDER BY window_start) AS n,
           count(*) OVER (PARTITION BY zone) AS total
    FROM recent_hours
), states AS (
    SELECT zone, 0::BIGINT AS n, total, value AS level, list_resize([]::DOUBLE[], 24, 0) AS offsets FROM series
    WHERE n = 1
    UNION ALL
    SELECT s.zone, h.n, s.total, level + 0.05 * (value - level - offsets[slot]),
           offsets[:slot - 1] || [offsets[slot] + 0.3 * (value - level - offsets[slot])] || offsets[slot + 1:]
    FROM states s JOIN series h ON h.zone IS NOT DISTINCT FROM s.zone AND h.n = s.n + 1
)
SELECT zone, TIMESTAMPTZ '2025-03-17 00:00:00+00' + to_hours(ahead) AS forecast_hour,
       greatest(0, least(1, level + offsets[ahead + 1])) AS forecast_congestion
FROM states, range(24) AS horizon (ahead) WHERE n = total AND total >= 24
