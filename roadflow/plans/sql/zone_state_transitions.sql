WITH states AS (
    SELECT *, CASE WHEN exact_congestion > 0.85 THEN 'CRITICAL' WHEN exact_congestion > 0.6 THEN 'BUSY'
        ELSE 'NORMAL' END AS state
    FROM finite_kpis WHERE congestion IS NOT NULL
), moves AS (
    SELECT a.zone, a.state AS from_state, b.state AS to_state, count(*) AS transitions
    FROM states a JOIN states b ON b.zone IS NOT DISTINCT FROM a.zone AND b.window_start = a.window_end GROUP BY ALL
)
SELECT *, transitions / sum(transitions) OVER (PARTITION BY zone, from_state) AS probability FROM moves
