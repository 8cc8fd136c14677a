-- uses: decoded_texts
-- The last usable dump line of each vacancy.
SELECT position AS line_no, * EXCLUDE (origin, position)
FROM decoded_texts
WHERE origin = 'dump'
QUALIFY position = max(position) OVER (PARTITION BY id)
