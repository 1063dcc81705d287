-- The last valid line of each camera in the sheets.
WITH split AS (
    SELECT file_name, line_no, list_transform(
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda f: nullif(if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f), '')) AS fields
    FROM camera_csv_lines WHERE line_no > 1
), typed AS (
    SELECT *, fields[1] AS camera_id, fields[2] AS zone, try_cast(fields[3] AS DOUBLE) AS latitude,
           try_cast(fields[4] AS DOUBLE) AS longitude,
           if(regexp_full_match(fields[5], '[+-]?\d+'), try_cast(fields[5] AS INTEGER), NULL) AS installation_year
    FROM split
)
SELECT camera_id, zone, latitude, longitude, installation_year
FROM typed
WHERE len(fields) = 5 AND camera_id IS NOT NULL AND (fields[3] IS NULL OR abs(latitude) <= 90)
  AND (fields[4] IS NULL OR abs(longitude) <= 180) AND (fields[5] IS NULL OR installation_year IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY camera_id ORDER BY file_name DESC, line_no DESC) = 1
