WITH instants AS (
    SELECT camera_id, epoch_us(event_time) AS start_us, event_time::DATE AS first_day,
           max(congestion_index) AS congestion
    FROM timed_readings WHERE camera_id IS NOT NULL AND congestion_index IS NOT NULL GROUP BY ALL
), spells AS (
    SELECT *, least(lead(start_us) OVER (PARTITION BY camera_id ORDER BY start_us), start_us + 900000000) AS end_us,
           epoch_us(first_day + 1) AS midnight_us
    FROM instants
), pieces AS (
    SELECT camera_id, first_day AS day, congestion, least(end_us, midnight_us) - start_us AS us FROM spells
    UNION ALL
    SELECT camera_id, first_day + 1, congestion, end_us - midnight_us FROM spells WHERE end_us > midnight_us
)
SELECT camera_id, day, sum(if(congestion <= 0.6, us, 0)) / 1e6 AS normal_seconds,
       sum(if(congestion > 0.6 AND congestion <= 0.85, us, 0)) / 1e6 AS busy_seconds,
       sum(if(congestion > 0.85, us, 0)) / 1e6 AS critical_seconds
FROM pieces GROUP BY ALL
