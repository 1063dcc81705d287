-- Every raw line with its reading.
SELECT l.*, d.* EXCLUDE (text) FROM raw_lines l JOIN decoded_texts d ON d.text = l.line
