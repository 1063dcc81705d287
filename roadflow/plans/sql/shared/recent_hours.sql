-- The hourly values of the 28 days before the forecasts are made, and their distance from then in hours.
SELECT *, (epoch(window_start) - epoch(TIMESTAMPTZ '2025-03-17 00:00:00+00')) / 3600 AS step
FROM hourly_history WHERE step >= -28 * 24 AND step < 0
