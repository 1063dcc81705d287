SELECT date_trunc('hour', arrival_time) AS arrival_hour,
       regexp_replace(regexp_replace(text, '[\r\n]+$', ''), '[\r\n]', ' ', 'g') AS line
FROM payload_texts
