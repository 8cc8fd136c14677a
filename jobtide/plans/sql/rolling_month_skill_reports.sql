-- uses: mentioned
WITH months AS (
    SELECT stamp::DATE AS as_of, (stamp - INTERVAL 1 MONTH)::DATE AS start
    FROM generate_series(DATE '2024-01-01', DATE '2024-03-31', INTERVAL 1 DAY) AS dates(stamp)
),
bases AS (
    SELECT as_of, start, count(key_skills) AS base
    FROM months JOIN postings ON day >= start AND day < as_of
    GROUP BY ALL
)
SELECT as_of, row_number() OVER (PARTITION BY as_of ORDER BY count(*) DESC, skill)::INT AS rank,
    skill, count(*) AS mentions, count(*) / base * 100 AS share
FROM bases JOIN mentioned ON day >= start AND day < as_of
GROUP BY as_of, skill, base
QUALIFY rank <= 50
