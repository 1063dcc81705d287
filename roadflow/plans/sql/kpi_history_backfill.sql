SELECT c.*, if(s.window_start IS NULL, 'inserted', 'replaced') AS origin
FROM computed_kpis c LEFT JOIN stored_kpis s ON s.zone IS NOT DISTINCT FROM c.zone AND s.window_start = c.window_start
UNION ALL
SELECT s.*, 'kept'
FROM stored_kpis s ANTI JOIN computed_kpis c ON s.zone IS NOT DISTINCT FROM c.zone AND s.window_start = c.window_start
