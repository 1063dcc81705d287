WITH both_sources AS (
    SELECT zone, event_time, congestion_index, false AS added FROM timed_readings
    UNION ALL
    SELECT zone, event_time, congestion_index, true FROM record_readings
), windows AS (
    SELECT zone, time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start,
           count(*) FILTER (NOT added) AS earlier_readings, count(*) FILTER (added) AS added_readings,
           avg(congestion_index) FILTER (NOT added) AS congestion_before, avg(congestion_index) AS congestion_after,
           coalesce(sum(congestion_index::DECIMAL(38, 6) - 0.70) FILTER (NOT added) > 0, false) AS was_critical,
           coalesce(sum(congestion_index::DECIMAL(38, 6) - 0.70) > 0, false) AS is_critical
    FROM both_sources GROUP BY ALL
)
SELECT zone, window_start,
       CASE WHEN earlier_readings = 0 THEN 'new' WHEN is_critical THEN 'raised' ELSE 'withdrawn' END AS revision,
       congestion_before, congestion_after, added_readings
FROM windows WHERE was_critical <> is_critical
