WITH pieces AS (SELECT unnest(string_split(replace(text, chr(13), ''), chr(10))) AS line FROM payload_texts),
sent_lines AS (SELECT line, count(*) AS n FROM pieces GROUP BY line),
landed_lines AS (SELECT line, count(*) AS n FROM raw_lines GROUP BY line)
SELECT line, coalesce(s.n, 0) AS sent, coalesce(l.n, 0) AS landed,
       CASE WHEN landed < sent THEN 'lost' WHEN sent = 0 THEN 'unknown' ELSE 'doubled' END AS verdict
FROM sent_lines s FULL JOIN landed_lines l USING (line)
WHERE sent <> landed AND NOT regexp_full_match(line, ' *')
