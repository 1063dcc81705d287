SELECT file_name, count(*) AS total_lines,
       count(*) FILTER (regexp_full_match(line, ' *')) AS blank_lines,
       count(*) FILTER (NOT well_formed AND NOT regexp_full_match(line, ' *')) AS malformed_lines,
       count(*) FILTER (well_formed AND event_time IS NULL) AS bad_time_lines,
       count(event_time) AS accepted_lines
FROM decoded_lines GROUP BY file_name
