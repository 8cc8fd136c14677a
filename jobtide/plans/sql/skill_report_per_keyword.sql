-- uses: last_details, accepted_hits
WITH found AS (
    SELECT keyword, key_skills, count(key_skills) OVER (PARTITION BY keyword) AS base
    FROM (SELECT DISTINCT keyword, id FROM accepted_hits) JOIN last_details USING (id)
)
SELECT keyword, row_number() OVER (PARTITION BY keyword ORDER BY count(*) DESC, skill)::INT AS rank,
    skill, count(*) AS mentions, count(*) / base * 100 AS share
FROM (SELECT keyword, base, unnest(key_skills).name AS skill FROM found)
WHERE skill IS NOT NULL
GROUP BY keyword, skill, base
QUALIFY rank <= 50
