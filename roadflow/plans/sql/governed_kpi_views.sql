WITH known AS (
    SELECT table_name, unnest(names) AS column_name, generate_subscripts(names, 1) AS place
    FROM (VALUES
        ('readings', ['camera_id', 'timestamp', 'zone', 'vehicle_count', 'avg_speed', 'congestion_index', 'status']),
        ('stored_kpis', ['zone', 'avg_speed', 'vehicle_count_total', 'rolling_congestion_index', 'critical_flag',
                         'window_start', 'window_end'])
    ) AS tables(table_name, names)
), views AS (
    SELECT reader_group, table_name, string_agg(column_name, ',' ORDER BY place) AS visible_columns
    FROM (SELECT DISTINCT * FROM reader_columns) JOIN known USING (table_name, column_name)
    GROUP BY ALL
), counted AS (
    SELECT 'readings' AS table_name, zone, count(*) AS n FROM readings GROUP BY zone
    UNION ALL
    SELECT 'stored_kpis', zone, count(*) FROM stored_kpis GROUP BY zone
), visible AS (
    SELECT DISTINCT g.reader_group, c.*
    FROM reader_zones g JOIN counted c ON g.all_zones OR g.zone IS NOT DISTINCT FROM c.zone
)
SELECT reader_group, table_name, visible_columns, coalesce(sum(n), 0)::BIGINT AS visible_rows
FROM views LEFT JOIN visible USING (reader_group, table_name)
GROUP BY ALL
