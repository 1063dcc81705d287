SELECT * FROM computed_kpis WHERE critical_flag = 'CRITICAL'
