SELECT k.zone, pct::INTEGER AS threshold_pct, count(k.congestion) AS windows,
       count(*) FILTER (k.exact_congestion * 100 > pct) AS alert_windows,
       count(*) FILTER (k.exact_congestion * 100 > pct AND coalesce(p.exact_congestion * 100 <= pct, true))
           AS alert_episodes
FROM finite_kpis k
LEFT JOIN finite_kpis p ON p.zone IS NOT DISTINCT FROM k.zone AND p.window_end = k.window_start
CROSS JOIN range(50, 100, 5) AS thresholds (pct)
GROUP BY ALL
