SELECT * EXCLUDE (run_time)
FROM (
    SELECT * FROM kpi_runs WHERE run_time < (SELECT max(run_time) FROM kpi_runs)
    UNION ALL BY NAME
    SELECT * FROM stored_kpis
)
QUALIFY row_number() OVER (PARTITION BY zone, window_start ORDER BY run_time DESC NULLS LAST) = 1
