SELECT zone, count(*) AS readings,
       first(zone) OVER (PARTITION BY nfc_normalize(lower(trim(zone, ' '))) ORDER BY count(*) DESC, zone)
           AS usual_spelling
FROM readings WHERE trim(zone, ' ') <> '' GROUP BY zone
QUALIFY zone <> usual_spelling
