SELECT * EXCLUDE (speed_not_finite, congestion_not_finite) FROM parsed_readings
