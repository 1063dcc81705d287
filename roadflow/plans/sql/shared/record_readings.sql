-- The well-formed records with a readable timestamp, and by how many hours it is ahead of their arrival.
SELECT *, (epoch_us(event_time) - epoch_us(arrival_time)) / 3600e6 AS hours_ahead
FROM decoded_records WHERE event_time IS NOT NULL
