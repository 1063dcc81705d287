SELECT n.zone, n.neighbour_zone, lag::INTEGER AS lag_minutes, count(*) AS window_pairs,
       if(count(DISTINCT a.congestion) > 1 AND count(DISTINCT b.congestion) > 1,
          corr(a.congestion, b.congestion), NULL) AS correlation
FROM zone_neighbours n
CROSS JOIN range(0, 35, 5) AS lags (lag)
JOIN finite_kpis a ON a.zone = n.zone
JOIN finite_kpis b ON b.zone = n.neighbour_zone AND b.window_start = a.window_start + to_minutes(lag)
WHERE a.congestion IS NOT NULL AND b.congestion IS NOT NULL
GROUP BY n.zone, n.neighbour_zone, lag HAVING count(*) >= 12
