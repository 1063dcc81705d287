SELECT * FROM computed_kpis
