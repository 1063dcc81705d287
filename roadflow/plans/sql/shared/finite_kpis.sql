-- The stored KPIs with non-finite measures as null, and congestion once more without rounding errors.
SELECT zone, if(isfinite(avg_speed), avg_speed, NULL) AS avg_speed, vehicle_count_total,
       if(isfinite(rolling_congestion_index), rolling_congestion_index, NULL) AS congestion,
       congestion::DECIMAL(38, 9) AS exact_congestion, critical_flag, window_start, window_end
FROM stored_kpis
