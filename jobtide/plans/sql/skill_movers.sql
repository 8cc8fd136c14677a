-- uses: mentioned
WITH months AS (
    SELECT id, day >= DATE '2024-02-15' AS recent, count(key_skills) OVER (PARTITION BY recent) AS base
    FROM postings
    WHERE day BETWEEN DATE '2024-01-15' AND DATE '2024-03-14'
),
shares AS (
    SELECT skill, recent, count(*) / base * 100 AS share
    FROM mentioned JOIN months USING (id)
    GROUP BY skill, recent, base
)
SELECT skill,
    coalesce(max(share) FILTER (NOT recent), 0) AS previous_share,
    coalesce(max(share) FILTER (recent), 0) AS current_share,
    current_share - previous_share AS change,
    CASE
        WHEN previous_share = 0 THEN 'new'
        WHEN current_share = 0 THEN 'gone'
        WHEN change > 0 THEN 'up'
        WHEN change < 0 THEN 'down'
        ELSE 'flat'
    END AS status
FROM shares
GROUP BY skill
