WITH RECURSIVE critical AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY window_start, zone) AS id, zone, window_start, window_end
    FROM stored_kpis WHERE critical_flag = 'CRITICAL' AND zone IS NOT NULL
), near AS (
    SELECT * FROM zone_neighbours UNION SELECT zone, zone FROM critical
), links AS MATERIALIZED (
    SELECT a.id, b.id AS other
    FROM critical a, near n, range(-5, 10, 5) AS steps (minutes), critical b
    WHERE n.zone = a.zone AND b.zone = n.neighbour_zone AND b.window_start = a.window_start + to_minutes(minutes)
), reached AS (
    -- Only a window without an earlier link can be the first of its event.
    SELECT id AS origin, id FROM links GROUP BY id HAVING min(other) = id
    UNION
    SELECT r.origin, l.other FROM reached r JOIN links l USING (id)
), events AS (SELECT id, min(origin) AS event FROM reached GROUP BY id)
SELECT arg_min(zone, id) AS origin_zone, min(window_start) AS event_start, max(window_end) AS event_end,
       count(*) AS windows, count(DISTINCT zone) AS zones
FROM critical JOIN events USING (id) GROUP BY event
