WITH labelled AS (
    SELECT *, CASE WHEN congestion_index > 0.85 THEN 'CRITICAL' WHEN congestion_index > 0.6 THEN 'BUSY'
        ELSE 'NORMAL' END AS label
    FROM parsed_readings
)
SELECT camera_id, "timestamp", zone, congestion_index, label AS status, labelled.status AS reported_status,
       label IS NOT DISTINCT FROM labelled.status AS agrees
FROM labelled
