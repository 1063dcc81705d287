SELECT * REPLACE (strftime(window_start, '%Y-%m-%dT%H:%M:%S.%gZ') AS window_start,
                  strftime(window_end, '%Y-%m-%dT%H:%M:%S.%gZ') AS window_end)
FROM stored_kpis WHERE critical_flag = 'CRITICAL'
