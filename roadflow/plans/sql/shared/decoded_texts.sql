-- Every distinct payload and raw line, with the reading in it if it is well-formed.
WITH texts AS (
    SELECT try(decode(payload)) AS text FROM stream_records UNION SELECT line FROM raw_lines
), objects AS (
    -- This parser also takes NaN and trailing commas, which are not JSON.
    SELECT text, CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*{') AND NOT regexp_matches(
                      regexp_replace(text, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]')
                      THEN text::JSON END AS object
    FROM texts
), checked AS (
    SELECT text, object, if(
        list_has_all(['NULL', 'VARCHAR'], json_type(object, ['camera_id', 'timestamp', 'zone', 'status']))
        AND list_has_all(['NULL', 'BIGINT', 'UBIGINT'], json_type(object, ['vehicle_count']))
        AND list_has_all(['NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'], json_type(object, ['avg_speed', 'congestion_index'])),
        object, NULL) AS reading
    FROM objects
), fields AS (
    SELECT text, object, reading IS NOT NULL AS well_formed,
           reading ->> 'camera_id' AS camera_id, reading ->> 'timestamp' AS "timestamp", reading ->> 'zone' AS zone,
           (reading ->> 'vehicle_count')::BIGINT AS vehicle_count, (reading ->> 'avg_speed')::DOUBLE AS avg_speed,
           (reading ->> 'congestion_index')::DOUBLE AS congestion_index, reading ->> 'status' AS status
    FROM checked
)
SELECT *,
       CASE WHEN regexp_full_match("timestamp",
           ' *\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)? *')
            THEN try_cast(trim("timestamp") AS TIMESTAMPTZ) END AS event_time
FROM fields
