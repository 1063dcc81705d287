SELECT camera_id, zone, max(arrival_time) AS last_heard,
       ((SELECT epoch_us(max(arrival_time)) FROM stream_records) - epoch_us(last_heard)) / 1e6 AS silent_seconds
FROM cameras LEFT JOIN stream_records ON partition_key = camera_id
GROUP BY camera_id, zone HAVING last_heard IS NULL OR silent_seconds > 3 * 3600
