-- uses: changes(saved)
WITH numbered AS (
    SELECT id, seq, CASE WHEN earlier IS NOT NULL THEN nullif(differing, '') END AS differing,
        count(*) FILTER (earlier IS NULL OR changes_saved.differing <> '')
            OVER (PARTITION BY id ORDER BY seq)::INT AS version
    FROM changes_saved
)
SELECT id, version, min(seq) AS from_seq,
    lead(min(seq)) OVER (PARTITION BY id ORDER BY version) AS to_seq,
    count(*) AS saves, max(differing) AS changed_fields
FROM numbered
GROUP BY id, version
