-- uses: decoded_texts
-- The usable detail responses.
SELECT position AS seq, * EXCLUDE (origin, position) FROM decoded_texts WHERE origin = 'detail'
