SELECT zone, window_start, 'no_zone' AS rule FROM stored_kpis WHERE regexp_full_match(coalesce(zone, ''), ' *')
UNION ALL
SELECT zone, window_start, 'unknown_flag' FROM stored_kpis WHERE critical_flag NOT IN ('CRITICAL', 'NORMAL')
UNION ALL
SELECT zone, window_start, 'wrong_flag' FROM finite_kpis
WHERE critical_flag = if(exact_congestion > 0.70, 'NORMAL', 'CRITICAL')
UNION ALL
SELECT zone, window_start, 'missing_measure' FROM stored_kpis
WHERE avg_speed IS NULL OR vehicle_count_total IS NULL OR rolling_congestion_index IS NULL
UNION ALL
SELECT zone, window_start, 'impossible_measure' FROM stored_kpis
WHERE NOT isfinite(avg_speed) OR NOT isfinite(rolling_congestion_index)
   OR avg_speed < 0 OR vehicle_count_total < 0 OR rolling_congestion_index < 0 OR rolling_congestion_index > 1
