SELECT h.*, p.hourly_congestion AS previous_congestion, h.hourly_congestion - p.hourly_congestion AS change
FROM hourly_means h
LEFT JOIN hourly_means p ON p.zone IS NOT DISTINCT FROM h.zone AND p.window_start = h.window_start - INTERVAL 1 HOUR
