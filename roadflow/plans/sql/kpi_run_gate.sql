WITH verdicts AS (
    SELECT run_time,
           count(*) FILTER (avg_speed < 0 OR NOT isfinite(avg_speed) OR vehicle_count_total < 0
                            OR rolling_congestion_index NOT BETWEEN 0 AND 1) AS impossible_rows,
           if(10 * impossible_rows > count(*), 'held', 'applied') AS verdict
    FROM kpi_runs GROUP BY run_time
), written AS (
    SELECT * FROM kpi_runs WHERE run_time IN (SELECT run_time FROM verdicts WHERE verdict = 'applied')
    UNION ALL BY NAME
    SELECT * FROM stored_kpis
), compared AS (
    SELECT run.run_time, old.window_start IS NULL AS is_new, old.critical_flag <> run.critical_flag AS reflagged,
           (old.avg_speed, old.vehicle_count_total, old.rolling_congestion_index, old.critical_flag, old.window_end)
           IS NOT DISTINCT FROM
           (run.avg_speed, run.vehicle_count_total, run.rolling_congestion_index, run.critical_flag, run.window_end)
               AS same
    FROM kpi_runs run LEFT JOIN written old
        ON old.zone IS NOT DISTINCT FROM run.zone AND old.window_start = run.window_start
        AND coalesce(old.run_time < run.run_time, true)
    QUALIFY row_number() OVER (
        PARTITION BY run.run_time, run.zone, run.window_start ORDER BY old.run_time DESC NULLS LAST) = 1
)
SELECT run_time, verdict, impossible_rows, count(*) FILTER (is_new) AS new_rows,
       count(*) FILTER (same) AS unchanged_rows, count(*) FILTER (NOT is_new AND NOT same) AS changed_rows,
       count(*) FILTER (reflagged) AS flag_changes
FROM verdicts JOIN compared USING (run_time) GROUP BY ALL
