SELECT shard, time_bucket(INTERVAL 5 MINUTE, arrival_time) AS window_start, count(*) AS records,
       sum(octet_length(payload))::BIGINT AS payload_bytes, count(event_time) AS accepted,
       count(*) - count(event_time) AS rejected,
       count(*) FILTER (arrival_time > event_time + INTERVAL 4 HOUR) AS late,
       count(*) FILTER (event_time > arrival_time + INTERVAL 4 HOUR) AS early
FROM decoded_records GROUP BY ALL
