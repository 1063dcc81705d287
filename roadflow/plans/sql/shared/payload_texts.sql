-- Every record's payload as text. Each longest start of a UTF-8 sequence that is not whole becomes U+FFFD.
SELECT arrival_time, coalesce(try(decode(payload)), array_to_string(list_transform(
           regexp_extract_all(hex(payload), '(?:C[2-9A-F]|D.)[89AB].'
               || '|(?:E0[AB].|ED[89].|E[1-9A-CEF][89AB].)(?:[89AB].)?'
               || '|(?:F0[9AB].|F48.|F[1-3][89AB].)(?:[89AB].){0,2}|..'),
           lambda bytes: coalesce(try(decode(unhex(bytes))), chr(65533))), '')) AS text
FROM stream_records
