-- Every stream record with its reading.
SELECT r.*, coalesce(d.well_formed, false) AS well_formed, d.* EXCLUDE (text, object, well_formed)
FROM stream_records r LEFT JOIN decoded_texts d ON d.text = try(decode(r.payload))
