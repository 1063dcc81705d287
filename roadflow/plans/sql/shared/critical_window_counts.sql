-- The number of critical windows of each zone that has any.
SELECT zone, count(*) AS critical_events FROM stored_kpis WHERE critical_flag = 'CRITICAL' GROUP BY ALL
