-- uses: details
-- The last usable response of each vacancy.
SELECT * FROM details QUALIFY seq = max(seq) OVER (PARTITION BY id)
