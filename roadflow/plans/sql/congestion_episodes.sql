WITH numbered AS (
    SELECT *, epoch(window_start) - 300 * row_number() OVER (PARTITION BY zone ORDER BY window_start) AS episode
    FROM finite_kpis WHERE critical_flag = 'CRITICAL'
)
SELECT zone, min(window_start) AS episode_start, max(window_end) AS episode_end, count(*) AS windows,
       max(congestion) AS peak_congestion, sum(vehicle_count_total)::BIGINT AS vehicles
FROM numbered GROUP BY zone, episode
