-- uses: details
-- The last usable response of each vacancy among those fetched before that month.
SELECT * FROM details
WHERE seq IN (SELECT seq FROM raw_details WHERE epoch(fetched_at) < epoch(DATE '2024-02-01'))
QUALIFY seq = max(seq) OVER (PARTITION BY id)
