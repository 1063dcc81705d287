WITH cells AS (
    SELECT 'camera_id' AS column_name, camera_id AS text, NULL::DOUBLE AS number FROM readings
    UNION ALL SELECT 'timestamp', "timestamp", NULL FROM readings
    UNION ALL SELECT 'zone', zone, NULL FROM readings
    UNION ALL SELECT 'vehicle_count', NULL, vehicle_count FROM readings
    UNION ALL SELECT 'avg_speed', NULL, avg_speed FROM readings
    UNION ALL SELECT 'congestion_index', NULL, congestion_index FROM readings
    UNION ALL SELECT 'status', status, NULL FROM readings
), judged AS (
    SELECT *, coalesce(NOT regexp_full_match(text, ' *'), isfinite(number)) AS usable, true AS present FROM cells
)
SELECT column_name, count(present) AS total_rows, count(present) - count(usable) AS null_rows,
       count(*) FILTER (NOT usable) AS unusable_rows, count(DISTINCT (text, number)) FILTER (usable) AS distinct_values,
       min(number) FILTER (usable) AS min_value, max(number) FILTER (usable) AS max_value,
       (max(length(text)) FILTER (usable))::INTEGER AS max_length
FROM (SELECT column_name FROM (DESCRIBE readings)) LEFT JOIN judged USING (column_name)
GROUP BY column_name
