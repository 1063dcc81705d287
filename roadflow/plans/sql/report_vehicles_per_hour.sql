SELECT date_trunc('hour', window_start) AS hour_bucket, sum(vehicle_count_total)::BIGINT AS vehicles
FROM stored_kpis GROUP BY ALL
